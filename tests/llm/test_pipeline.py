"""What the stages of the corpus pipeline keep and change."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from tessera.llm import language
from tessera.llm.arrow_text import slices


def test_documents_with_four_fifths_in_common_are_duplicates(spark, scratch, make_docs, prose):
    # Of all shingles 83 % are in both of the first two texts.
    texts = [prose(200, 1), f"{prose(200, 1)} {prose(40, 2)}", prose(200, 3), f"{prose(200, 3)} {prose(60, 4)}"]
    kept = corpus_pipeline.keep_one_of_each_group(spark, make_docs(texts), scratch)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_good_documents, corpus_pipeline.keep_known_languages])
def test_python_sees_each_text_once(spark, scratch, make_docs, prose, capsys, stage):
    # Long enough that texts of one made-up language are alike: each stage keeps them all.
    kept = stage(spark, make_docs([prose(600, i) for i in range(9)]), scratch)
    capsys.readouterr()
    kept.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert kept.count() == 9


def test_learning_languages_counts_each_text_once(make_docs, prose, monkeypatch):
    plans = []
    collect = DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda rows: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or collect(rows))
    model = language.train(make_docs([prose(60, i) for i in range(9)]))
    assert list(np.unique(model.languages)) == ["en"]
    assert plans[-1].count("ArrowEvalPython") == 1


def test_texts_counted_in_steps_have_the_counts_of_the_whole(prose):
    part, = slices(pa.array([None, "é x", *(prose(9, i) for i in range(9)), ""]))
    counts, letters = language.gram_counts(part)
    steps = [language.gram_counts(part[at : at + 5]) for at in range(0, len(part), 5)]
    assert (np.vstack([s[0] for s in steps]) == counts).all()
    assert (np.concatenate([s[1] for s in steps]) == letters).all()
