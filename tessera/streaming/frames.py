"""Frame topic to count table, as a Structured Streaming query.

Two modes:

* :func:`start_frame_ingest` drops repeats within each micro-batch only (the consumer's
  behaviour), logging per-batch totals before de-duplication and the repeats removed.
* :func:`start_deduped_ingest` stores each (video_id, frame_number) once across all
  batches and restarts: de-duplication is a stateful streaming operator whose state
  lives in the query checkpoint; messages with a null key part go to a reject table.

Both sinks write each batch under its batch id (see :mod:`tessera.sources.stored_tables`),
so a batch replayed after a failure is not appended twice, and a failing write fails the
batch, which is then retried from the checkpoint instead of being dropped.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.constants import FRAME_TRIGGER
from tessera.operators import frames as fr
from tessera.schemas import COUNT_COLUMNS, COUNT_TABLE
from tessera.sources import stored_tables

log = logging.getLogger("tessera.frames")

def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class BatchDedupSink:
    """``foreachBatch`` sink: flatten, log totals, drop repeats within the batch, append."""

    def __init__(self, table_root: str, show_on_failure: int = 5):
        self.table_root = table_root
        self.show_on_failure = show_on_failure
        self.stats: list[dict] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        started = _now()
        tag = uuid.uuid4().hex[:8]
        before, after = Observation(f"frames_in_{tag}"), Observation(f"frames_out_{tag}")
        # Totals before de-duplication and the rows kept are observed while the batch is
        # written, so the batch is decoded once and no extra pass counts it.
        flat = fr.flatten_messages(batch).observe(
            before,
            F.count(F.lit(1)).alias("frames"), F.sum("total_vehicles").alias("total"),
            F.sum("car_count").alias("cars"), F.sum("bus_count").alias("buses"),
            F.sum("truck_count").alias("trucks"), F.sum("motorbike_count").alias("motorbikes"),
        )
        kept = fr.first_per_key(flat, ["partition", "offset"])
        rows = kept.select(*COUNT_COLUMNS[:-1], F.lit(started).cast("timestamp").alias("processed_at")) \
            .observe(after, F.count(F.lit(1)).alias("kept"))
        try:
            stored_tables.write_batch(rows, self.table_root, batch_id=batch_id)
        except Exception:
            rows.show(self.show_on_failure, truncate=False)
            raise
        totals = before.get
        stat = {"batch_id": batch_id, **totals, "removed": totals["frames"] - after.get["kept"]}
        self.stats.append(stat)
        log.info("frame batch %s", stat)


def start_frame_ingest(messages: DataFrame, table_root: str, checkpoint: str, name: str = "frame_ingest",
                       trigger: str | None = FRAME_TRIGGER, drain: bool = True) -> tuple[StreamingQuery, BatchDedupSink]:
    """Start the per-batch de-duplicating ingest of a topic stream into a count table.

    ``drain`` (default) processes everything available and stops; otherwise the query runs
    on a processing-time ``trigger``.
    """
    sink = BatchDedupSink(table_root)
    writer = messages.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=trigger)
    return writer.start(), sink


class KeyedSink:
    """``foreachBatch`` sink after cross-batch de-duplication: good rows and rejects."""

    def __init__(self, table_root: str, reject_root: str):
        self.table_root = table_root
        self.reject_root = reject_root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        started = F.lit(_now()).cast("timestamp")
        batch = batch.persist()
        try:
            good = batch.where(F.col("_reject").isNull()).select(*COUNT_COLUMNS[:-1], started.alias("processed_at"))
            bad = batch.where(F.col("_reject").isNotNull()).select(
                "partition", "offset", *COUNT_COLUMNS[:-1], started.alias("processed_at"))
            stored_tables.write_batch(bad, self.reject_root, batch_id=batch_id)
            stored_tables.write_batch(good, self.table_root, batch_id=batch_id)
        finally:
            batch.unpersist()


def reject_schema():
    from pyspark.sql import types as T
    return T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
                         *COUNT_TABLE.fields])


def start_deduped_ingest(messages: DataFrame, table_root: str, reject_root: str, checkpoint: str,
                         name: str = "frame_ingest_deduped", trigger: str | None = FRAME_TRIGGER,
                         drain: bool = True) -> StreamingQuery:
    """Start the ingest that stores every frame key exactly once across batches and restarts.

    Rows with a null key part carry their own (partition, offset) tag so that they are
    kept apart from each other and routed to the reject table.
    """
    flat = fr.flatten_messages(messages)
    key_missing = F.col("video_id").isNull() | F.col("frame_number").isNull()
    tagged = flat.withColumn(
        "_reject", F.when(key_missing, F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string"))))
    unique = tagged.dropDuplicates(["video_id", "frame_number", "_reject"])
    writer = unique.writeStream.queryName(name).option("checkpointLocation", checkpoint) \
        .foreachBatch(KeyedSink(table_root, reject_root))
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=trigger)
    return writer.start()


def run_until_done(query: StreamingQuery, deadline_seconds: float | None = None) -> None:
    """Wait for a draining query to finish, or stop it at the deadline (never mid-batch)."""
    if deadline_seconds is None:
        query.awaitTermination()
        return
    end = time.monotonic() + deadline_seconds
    while query.isActive and time.monotonic() < end:
        query.awaitTermination(1)
    if query.isActive:
        while query.status.get("isTriggerActive"):
            time.sleep(0.2)
        query.stop()
    if query.exception():
        raise query.exception()


def ingest_table(spark: SparkSession, messages_path: str, table_root: str, checkpoint: str,
                 deduped: bool = False, reject_root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Drain a replayed frame topic into the count table and return the table's rows."""
    from tessera.sources.topics import table_stream

    stream = table_stream(spark, messages_path, max_files)
    if deduped:
        query = start_deduped_ingest(stream, table_root, reject_root or f"{table_root}_rejects", checkpoint)
    else:
        query, _ = start_frame_ingest(stream, table_root, checkpoint)
    run_until_done(query)
    if query.exception():
        raise query.exception()
    return stored_tables.read(spark, table_root, COUNT_TABLE)
