"""Streams: equal to the batch result, restartable without loss or re-append, and
scored by the champion current when each micro-batch starts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators import frames as fr
from tessera.operators import models as md
from tessera.schemas import COUNT_COLUMNS
from tessera.sources import topics
from tessera.streaming import frames as sf
from tessera.streaming import reviews as sr


def _split_topic(spark, src, dest, parts=4):
    df = spark.read.parquet(src)
    n = df.count()
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        (df.withColumn("_r", F.row_number().over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("partition", "offset")))
         .where((F.col("_r") > lo) & (F.col("_r") <= hi)).drop("_r").coalesce(1)
         .write.parquet(f"{dest}/part{i}"))
    return [f"{dest}/part{i}" for i in range(parts)]


@pytest.fixture()
def topic_dir(spark, sf001, scratch):
    folder = f"{scratch}/topic"
    parts = _split_topic(spark, f"{sf001}/frame_messages.parquet", f"{scratch}/parts")
    import glob
    import os
    import shutil

    os.makedirs(folder)
    for i, p in enumerate(parts):
        f = glob.glob(f"{p}/*.parquet")[0]
        shutil.copy(f, f"{folder}/batch-{i}.parquet")
    return folder


def _flat_messages(spark, sf001):
    return fr.flatten_messages(spark.read.parquet(f"{sf001}/frame_messages.parquet")).collect()


def test_frame_stream_laws_and_restart(spark, sf001, topic_dir, scratch):
    table, ckpt = f"{scratch}/counts", f"{scratch}/ckpt"
    stream = topics.table_stream(spark, topic_dir, max_files=1)
    query, sink = sf.start_frame_ingest(stream, table, ckpt)
    sf.run_until_done(query)
    rows = sf.stored_tables.read(spark, table, sf.COUNT_TABLE).collect()
    msgs = _flat_messages(spark, sf001)
    key = lambda r: (r["video_id"], r["frame_number"])
    per_key = Counter(key(m) for m in msgs)
    forms = {(key(m), tuple(m[c] for c in COUNT_COLUMNS[2:-1])) for m in msgs}
    assert {key(r) for r in rows} == set(per_key)
    out = Counter(key(r) for r in rows)
    assert all(1 <= out[k] <= per_key[k] for k in per_key)
    assert all((key(r), tuple(r[c] for c in COUNT_COLUMNS[2:-1])) in forms for r in rows)
    assert len({(key(r), r["processed_at"]) for r in rows}) == len(rows)
    assert len(sink.stats) == 4 and sum(s["frames"] for s in sink.stats) == len(msgs)
    # A restart on the same checkpoint resumes after the last batch: nothing is appended again.
    again, _ = sf.start_frame_ingest(topics.table_stream(spark, topic_dir, max_files=1), table, ckpt)
    sf.run_until_done(again)
    assert sf.stored_tables.read(spark, table, sf.COUNT_TABLE).count() == len(rows)


def test_replayed_batch_is_not_appended_twice(spark, sf001, scratch):
    table = f"{scratch}/counts"
    batch = spark.read.parquet(f"{sf001}/frame_messages.parquet")
    sink = sf.BatchDedupSink(table)
    sink(batch, 0)
    sink(batch, 0)
    assert sf.stored_tables.read(spark, table, sf.COUNT_TABLE).count() == sink.stats[0]["frames"] - sink.stats[0]["removed"]


def test_failing_sink_fails_the_batch_and_the_retry_stores_it(spark, topic_dir, scratch):
    table, ckpt = f"{scratch}/counts", f"{scratch}/ckpt"

    class Flaky(sf.BatchDedupSink):
        calls = 0

        def __call__(self, batch, batch_id):
            Flaky.calls += 1
            if Flaky.calls == 2:
                raise RuntimeError("sink down")
            super().__call__(batch, batch_id)

    flaky = Flaky(table)
    q = topics.table_stream(spark, topic_dir, max_files=1).writeStream.option("checkpointLocation", ckpt) \
        .foreachBatch(flaky).trigger(availableNow=True).start()
    with pytest.raises(Exception):
        q.awaitTermination()
    partial = sf.stored_tables.read(spark, table, sf.COUNT_TABLE).count()
    query, _ = sf.start_frame_ingest(topics.table_stream(spark, topic_dir, max_files=1), table, ckpt)
    sf.run_until_done(query)
    full = sf.stored_tables.read(spark, table, sf.COUNT_TABLE)
    assert full.count() > partial
    assert full.select("processed_at").distinct().count() == 4


def test_deduped_stream_stores_each_key_once(spark, sf001, topic_dir, scratch):
    table, rejects, ckpt = f"{scratch}/counts", f"{scratch}/rejects", f"{scratch}/ckpt"
    q = sf.start_deduped_ingest(topics.table_stream(spark, topic_dir, max_files=1), table, rejects, ckpt)
    sf.run_until_done(q)
    rows = sf.stored_tables.read(spark, table, sf.COUNT_TABLE).collect()
    msgs = _flat_messages(spark, sf001)
    keys = {(m["video_id"], m["frame_number"]) for m in msgs if m["video_id"] is not None and m["frame_number"] is not None}
    assert len(rows) == len(keys) == len({(r["video_id"], r["frame_number"]) for r in rows})
    bad = sum(1 for m in msgs if m["video_id"] is None or m["frame_number"] is None)
    assert sf.stored_tables.read(spark, rejects, sf.reject_schema()).count() == bad
    q2 = sf.start_deduped_ingest(topics.table_stream(spark, topic_dir, max_files=1), table, rejects, ckpt)
    sf.run_until_done(q2)
    assert sf.stored_tables.read(spark, table, sf.COUNT_TABLE).count() == len(rows)


def test_hot_swap_uses_champion_current_at_batch_start(spark, sf001, scratch):
    heads = spark.read.parquet(f"{sf001}/model_heads.parquet").cache()
    log = spark.read.parquet(f"{sf001}/promotion_log.parquet").select("timestamp", "model_version", "status")
    promoted = []

    def decisions():
        extra = spark.createDataFrame(promoted, "timestamp string, model_version string, status string")
        return log.unionByName(extra)

    resolver = sr.ChampionResolver(lambda: heads, decisions)
    sink = sr.ScoringSink(f"{scratch}/results", resolver, preview_rows=0)
    msgs = spark.read.parquet(f"{sf001}/review_messages.parquet").orderBy("partition", "offset").collect()
    batches = [msgs[:100], msgs[100:200], msgs[200:]]
    schema = "offset long, partition int, topic string, broker_time timestamp, value binary"
    first = resolver.current().version
    sink(spark.createDataFrame(batches[0], schema), 0)
    # Decisions made up for the test: a promotion, then one naming a version without heads.
    promoted.append(("29990101_000000", "absa-20260310_073000", "UPDATED"))
    sink(spark.createDataFrame(batches[1], schema), 1)
    # A challenger that fails validation is never loaded: the last good model stays.
    promoted.append(("29990102_000000", "absa-missing", "UPDATED"))
    sink(spark.createDataFrame(batches[2], schema), 2)
    assert sink.versions == [(0, first), (1, "absa-20260310_073000"), (2, "absa-20260310_073000")]
    out = sf.stored_tables.read(spark, f"{scratch}/results", sr.SCORED)
    per_offset = {r["offset"]: r["model_version"] for r in out.collect()}
    assert {per_offset[m["offset"]] for m in batches[0]} == {first}
    assert {per_offset[m["offset"]] for m in batches[1]} == {"absa-20260310_073000"}
    # Labels equal what the stamped model gives for the text.
    model = md.load_model(heads, "absa-20260310_073000")
    check = out.where(F.col("model_version") == model.version).withColumn("_v", sink.encoder(F.col("text")))
    again = md.label_reviews(check, model, vec_col="_v", keep=["offset"]).collect()
    stored = {r["offset"]: r for r in out.collect()}
    assert all(r["price"] == stored[r["offset"]]["price"] and r["others"] == stored[r["offset"]]["others"] for r in again)


def test_idle_stop_waits_for_a_quiet_period(spark, sf001, scratch):
    heads = spark.read.parquet(f"{sf001}/model_heads.parquet")
    log = spark.read.parquet(f"{sf001}/promotion_log.parquet")
    sink = sr.ScoringSink(f"{scratch}/results", sr.ChampionResolver(lambda: heads, lambda: log), preview_rows=0)
    stream = topics.table_stream(spark, f"{sf001}/review_messages.parquet")
    q = sr.start_scoring(stream, sink, f"{scratch}/ckpt", drain=False, trigger="1 second")
    start = dt.datetime.now()
    sr.run_with_idle_stop(q, sink, idle_seconds=3)
    assert not q.isActive
    assert (dt.datetime.now() - start).total_seconds() >= 3
    assert sf.stored_tables.read(spark, f"{scratch}/results", sr.SCORED).count() == 400


def test_promotion_reaches_the_next_batch(spark, sf001, scratch):
    from tessera.operators import promotion as pr
    from tessera.plans import retrain

    reg = retrain.registry_for(spark, sf001, f"{scratch}/registry")
    sink = sr.ScoringSink(f"{scratch}/results", sr.ChampionResolver(reg.heads, reg.decisions), preview_rows=0)
    msgs = spark.read.parquet(f"{sf001}/review_messages.parquet")
    sink(msgs.where("offset < 50"), 0)
    before = reg.champion()
    record = retrain.decide(reg, "absa-20260310_073000").first()
    assert record["status"] == "UPDATED"
    sink(msgs.where("offset >= 50"), 1)
    assert sink.versions == [(0, before), (1, "absa-20260310_073000")]
    assert pr.read_log(spark, reg.decision_log).count() == 1


def test_deadline_stops_a_running_ingest_between_batches(spark, topic_dir, scratch):
    import time

    table, ckpt = f"{scratch}/counts", f"{scratch}/ckpt"
    query, sink = sf.start_frame_ingest(topics.table_stream(spark, topic_dir, max_files=1), table, ckpt,
                                        trigger="1 second", drain=False)
    start = time.monotonic()
    sf.run_until_done(query, deadline_seconds=8)
    assert not query.isActive and time.monotonic() - start >= 8
    stored = sf.stored_tables.read(spark, table, sf.COUNT_TABLE)
    # Every committed batch is whole: its rows equal its frames minus the repeats removed.
    assert stored.count() == sum(s["frames"] - s["removed"] for s in sink.stats)
