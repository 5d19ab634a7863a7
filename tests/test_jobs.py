"""Every job of (session, folder) runs on the odd tables: nulls, repeated rows and repeated keys."""

from __future__ import annotations

import inspect
import os

import pytest

from tessera.plans import counts, datasets, models, resets, retrain, reviews, sentiment, streams, vehicles

MODULES = (counts, datasets, models, resets, retrain, reviews, sentiment, streams, vehicles)
#: Parts of jobs, which return no table of their own.
PARTS = {"labelled", "examples", "load", "heads", "promotion_log", "registry_for"}


def jobs():
    for module in MODULES:
        for name, job in inspect.getmembers(module, inspect.isfunction):
            needed = [p.name for p in inspect.signature(job).parameters.values() if p.default is p.empty]
            if job.__module__ == module.__name__ and needed == ["spark", "folder"] and name[0] != "_" and name not in PARTS:
                yield job


# In the odd tables the newest challenger's heads are malformed, which must stop a decision.
REFUSED = {"champion_challenger_pairing", "promotion_decision"}


@pytest.mark.parametrize("job", jobs(), ids=lambda f: f.__name__)
def test_job_runs_on_odd_tables(spark, data_dir, job):
    folder = os.path.join(data_dir, "odd")
    if job.__name__ in REFUSED:
        with pytest.raises(ValueError, match="fails head validation"):
            job(spark, folder)
    else:
        job(spark, folder).collect()


def test_resets_report_all_rows(spark, sf001):
    assert resets.count_table_reset(spark, sf001).first()[0] == spark.read.parquet(f"{sf001}/frame_counts.parquet").count()
    assert resets.sentiment_table_reset(spark, sf001).first()[0] == spark.read.parquet(
        f"{sf001}/sentiment_results.parquet").count()


def test_an_empty_training_sample_is_an_error(spark, sf001):
    with pytest.raises(ValueError, match="empty"):
        datasets.training_data_prepare(spark, sf001, rate=0.0)
