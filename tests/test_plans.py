"""Plan checks and partition independence: relational jobs stay in the JVM, scans read
only the columns they use, and results do not depend on how input is partitioned."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tessera.operators import counts as ct
from tessera.operators import frames as fr
from tessera.operators.models import label_reviews
from tessera.operators.reviews import hashing_encoder
from tessera.plans import counts, datasets, models, sentiment, vehicles

RELATIONAL = [
    vehicles.frame_counts_flatten, vehicles.frame_batch_dedup, vehicles.frame_key_redeliveries,
    vehicles.per_frame_class_counts, vehicles.video_vehicle_totals, counts.per_video_stats_full,
    counts.recent_frames, counts.count_table_compaction, sentiment.sentiment_sample,
    sentiment.aspect_sentiment_counts_full, datasets.training_data_prepare, models.model_evaluation,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_no_python_in_relational_jobs(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_every_review_is_scored_once(spark, sf001):
    for job in (models.review_labelling, models.multi_aspect_loss, models.aspect_logits):
        assert _plan(job(spark, sf001)).count("ArrowEvalPython [score") <= 1


def test_encoding_and_scoring_share_a_python_worker(spark, sf001):
    texts = spark.range(3).select(F.col("id").alias("row_id"), F.col("id").cast("string").alias("text"))
    vectors = texts.withColumn("_vec", hashing_encoder()(F.col("text")))
    plan = _plan(label_reviews(vectors, models.load(spark, sf001), vec_col="_vec"))
    assert plan.count("EvalPython") == 1


def test_flatten_reads_only_what_it_needs(spark, sf001):
    plan = _plan(vehicles.frame_counts_flatten(spark, sf001))
    assert "ReadSchema: struct<offset:bigint,partition:int,value:binary>" in plan


def test_readable_frames_push_their_filters(spark, sf001):
    plan = _plan(vehicles.per_frame_class_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(jpeg)" in plan


def _shuffled(spark, df, parts):
    return df.repartition(parts)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/frame_messages.parquet")
    stored = spark.read.parquet(f"{sf001}/frame_counts.parquet")
    outs = []
    for parts in (1, 7):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts * 3))
        dedup = fr.dedup_batch(fr.flatten_messages(_shuffled(spark, msgs, parts)))
        stats = ct.per_video_stats(_shuffled(spark, stored, parts))
        recent = ct.recent_window(_shuffled(spark, stored, parts))
        outs.append([sorted(map(tuple, d.collect()), key=repr) for d in (dedup, stats, recent)])
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert outs[0] == outs[1]


def test_batch_totals_and_dedup_example(spark):
    # One camera, two batches made up for the test: frames [5, 5, 10] and [5, 15].
    def batch(frames):
        rows = [(0, i, json.dumps({"video_id": "v", "frame_number": f, "timestamp": 1.0,
                                   "vehicle_counts": {"car": 1, "bus": 0, "truck": 0, "motorbike": 0},
                                   "total_vehicles": 1}).encode()) for i, f in enumerate(frames)]
        return fr.flatten_messages(spark.createDataFrame(rows, "partition int, offset long, value binary"))

    first, second = batch([5, 5, 10]), batch([5, 15])
    assert fr.batch_totals(first).first()["frames"] == 3 and fr.batch_totals(second).first()["frames"] == 2
    assert fr.dedup_batch(first).count() == 2 and fr.dedup_batch(second).count() == 2


def test_null_camera_dropped_by_stats_kept_by_load_check(spark):
    rows = spark.createDataFrame([("v", 1, 3), (None, 2, 4), (None, None, None)],
                                 "video_id string, frame_number int, total_vehicles int")
    for c in ct.CLASS_COLUMNS:
        rows = rows.withColumn(c, F.lit(1))
    stats = {r["video_id"]: r for r in ct.per_video_stats(rows).collect()}
    check = {r["video_id"]: r for r in ct.load_check(rows).collect()}
    assert set(stats) == {"v"} and set(check) == {"v", None}
    assert check[None]["frames"] == 2 and check[None]["vehicles"] == 4


@pytest.mark.parametrize("job", [vehicles.frame_key_redeliveries, vehicles.frame_message_quarantine,
                                 vehicles.late_frame_report, vehicles.topic_vehicle_totals,
                                 vehicles.frame_message_decode],
                         ids=lambda j: j.__name__)
def test_each_message_is_parsed_once(spark, sf001, job):
    assert _plan(job(spark, sf001)).count("parseJson") == 1
