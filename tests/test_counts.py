"""Count-table maintenance: merge, compaction and reset keep their laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import counts as ct
from tessera.operators import frames as fr
from tessera.plans import counts as pc
from tessera.plans import resets
from tessera.schemas import COUNT_TABLE
from tessera.sources import stored_tables


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_merge_adds_only_new_keys_and_is_idempotent(spark, sf001, scratch):
    table = f"{scratch}/counts"
    stored = spark.read.parquet(f"{sf001}/frame_counts.parquet")
    stored_tables.write_batch(stored, table, batch_id=0)
    messages = spark.read.parquet(f"{sf001}/frame_messages.parquet")
    added = pc.merge_into_table(spark, table, messages, 1)
    after = stored_tables.read(spark, table, COUNT_TABLE)
    assert after.count() == stored.count() + added
    flat = fr.flatten_messages(messages).where("video_id IS NOT NULL AND frame_number IS NOT NULL")
    want_new = flat.select("video_id", "frame_number").distinct().join(
        stored.select("video_id", "frame_number").where("video_id IS NOT NULL"), ["video_id", "frame_number"], "left_anti")
    assert added == want_new.count()
    for batch in (1, 2):
        assert pc.merge_into_table(spark, table, messages, batch) == 0
    assert stored_tables.read(spark, table, COUNT_TABLE).count() == stored.count() + added
    cols = [c for c in COUNT_TABLE.fieldNames()]
    last = stored.agg(F.max("processed_at")).first()[0]
    assert _rows(stored_tables.read(spark, table, COUNT_TABLE).where(F.col("processed_at") <= F.lit(last)), cols) == \
        _rows(stored.select(*cols), cols)


def test_compaction_is_idempotent(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/frame_counts.parquet")
    once = ct.compact(stored)
    twice = ct.compact(once)
    cols = COUNT_TABLE.fieldNames()
    assert _rows(once, cols) == _rows(twice, cols)
    assert once.count() == once.select("video_id", "frame_number").distinct().count()


def test_reset_reports_rows_and_leaves_an_empty_table(spark, sf001, scratch):
    first, second, third = (f"{scratch}/{name}" for name in ("first", "second", "third"))
    assert resets.start_afresh(spark, first, second, COUNT_TABLE).first()["removed"] == 0
    stored = spark.read.parquet(f"{sf001}/frame_counts.parquet")
    stored_tables.write_batch(stored, second, batch_id=0)
    assert resets.start_afresh(spark, second, third, COUNT_TABLE).first()["removed"] == stored.count()
    empty = spark.read.parquet(third)
    assert empty.count() == 0 and empty.columns == COUNT_TABLE.fieldNames()


def test_writing_a_batch_again_replaces_only_that_batch(spark, scratch):
    for batch, rows in ((0, 3), (1, 5), (1, 4)):
        stored_tables.write_batch(spark.range(rows), f"{scratch}/table", batch_id=batch)
    assert stored_tables.read(spark, f"{scratch}/table", spark.range(0).schema).count() == 7


def test_compaction_writes_a_whole_table(spark, sf001):
    compacted = pc.count_table_compaction(spark, sf001)
    stored = spark.read.parquet(f"{sf001}/frame_counts.parquet")
    assert compacted.inputFiles() and not set(compacted.inputFiles()) & set(stored.inputFiles())
    cols = COUNT_TABLE.fieldNames()
    assert _rows(compacted, cols) == _rows(ct.compact(stored), cols)


def test_reconciliation_follows_its_laws(spark, sf001):
    rows = pc.count_table_reconciliation(spark, sf001).collect()
    topic = fr.flatten_messages(spark.read.parquet(f"{sf001}/frame_messages.parquet"))
    stored = spark.read.parquet(f"{sf001}/frame_counts.parquet")
    keys = [{(r[0], r[1]) for r in df.select("video_id", "frame_number").distinct().collect() if None not in tuple(r)}
            for df in (topic, stored)]
    assert sum(r["topic_frames"] for r in rows) == len(keys[0]) and sum(r["stored_frames"] for r in rows) == len(keys[1])
    assert sum(r["missing"] for r in rows) == len(keys[0] - keys[1]) and sum(r["extra"] for r in rows) == len(keys[1] - keys[0])
    for r in rows:
        both = r["matching"] + r["differing"]
        assert (r["topic_frames"], r["stored_frames"]) == (both + r["missing"], both + r["extra"])
    assert sum(r["matching"] for r in rows) > 0


def test_shop_sentiment_splits_each_line_by_its_labels(spark):
    from tessera.constants import ASPECTS
    from tessera.operators.sentiment import shop_sentiment

    lines = spark.createDataFrame([("a", "good"), ("a", "good"), ("a", "new"), (None, "good"), ("b", None)], "shop string, review string")
    rows = [("good", *["POS"] * 8), ("good", *["NEG"] * 7, "x"), (None, *["POS"] * 8)]
    stored = spark.createDataFrame(rows, "text string, " + ", ".join(f"{a} string" for a in ASPECTS))
    got = {(r["shop"], r["aspect"]): tuple(r)[2:] for r in shop_sentiment(lines, stored).collect()}
    assert len(got) == 16
    assert got["a", ASPECTS[0]] == (3, 2, 1.0, 0.0, 1.0) and got["a", ASPECTS[7]] == (3, 2, 2.0, 0.0, 0.0)
    assert got[None, ASPECTS[0]] == (1, 1, 0.5, 0.0, 0.5)
