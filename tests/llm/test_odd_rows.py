"""Every operator and every pipeline stage takes odd rows, and tables without any row."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tessera.llm import (html_text, near_duplicates
                         )


@pytest.fixture(params=["odd", "empty"])
def docs(request, odd_docs):
    return odd_docs if request.param == "odd" else odd_docs.limit(0)


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=lambda f: f.__name__)
def test_stage(spark, scratch, docs, stage):
    out = stage(spark, docs, scratch)
    rows = out.collect()
    assert len(rows) <= max(docs.count(), 40)
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert out.columns == docs.columns


def test_no_pages(spark, scratch):
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(os.path.join(scratch, "pages.parquet"))
    assert html_text.page_texts(spark, scratch).count() == 0


def test_pages(spark, scratch):
    pages = [(1, "http://a", None), (2, None, ""), (None, "http://a", "<p>x"), (2, None, "")]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(
        os.path.join(scratch, "pages.parquet"))
    assert sorted(r["text"] for r in html_text.page_texts(spark, scratch).collect()) == ["", "", "", "x"]
