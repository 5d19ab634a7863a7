"""Review topic to sentiment table, scored by the serving champion, as a streaming query.

Each micro-batch resolves the champion once when it starts (so a promotion committed
before the batch is used by it, without restarting the query), encodes the texts,
labels eight aspects and appends the rows, stamped with ``model_version``, under the
batch id. No review text is collected to the driver: scoring is a projection with the
model's weights inlined. The query stops after an idle period, never mid-batch.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.constants import ASPECTS, REVIEW_IDLE_STOP_SECONDS, REVIEW_TRIGGER
from tessera.operators import metrics as mt
from tessera.operators import models as md
from tessera.operators.reviews import Encoder, decode_review_messages, hashing_encoder
from tessera.sources import stored_tables

log = logging.getLogger("tessera.reviews")

SCORED = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
     T.StructField("id", T.StringType()), T.StructField("text", T.StringType()),
     T.StructField("model_version", T.StringType())]
    + [T.StructField(a, T.StringType()) for a in ASPECTS]
)


class ChampionResolver:
    """Finds the serving champion from the head and decision tables and loads it.

    The tables are read through callables, so each call sees rows appended since. If the
    champion's heads vanish or fail validation, the last loaded model stays in use.
    """

    def __init__(self, heads: Callable[[], DataFrame], decisions: Callable[[], DataFrame]):
        self.heads = heads
        self.decisions = decisions
        self.model: md.Model | None = None

    def current(self) -> md.Model:
        try:
            heads = self.heads()
            version = md.champion_version(heads, self.decisions())
            if self.model is None or version != self.model.version:
                model = md.load_model(heads, version)
                mt.require_servable(model)
                self.model = model
        except Exception:
            if self.model is None:
                raise
            log.warning("keeping model %s: champion lookup failed", self.model.version, exc_info=True)
        return self.model


class ScoringSink:
    """``foreachBatch`` sink: resolve the champion once, label the batch, append it.

    ``after_batch`` is called with the id of every batch that was stored, before the next one starts.
    """

    def __init__(self, table_root: str, resolver: ChampionResolver, encoder: Encoder | None = None,
                 preview_rows: int = 5, after_batch: Callable[[int], None] | None = None):
        self.table_root = table_root
        self.resolver = resolver
        self.encoder = encoder or hashing_encoder()
        self.preview_rows = preview_rows
        self.after_batch = after_batch
        self.last_nonempty_start: float | None = None
        self.versions: list[tuple[int, str]] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        started = time.monotonic()
        model = self.resolver.current()
        if batch.isEmpty():
            return
        self.last_nonempty_start = started
        decoded = decode_review_messages(batch, keep=("partition", "offset"))
        texts = decoded.withColumn("text", F.coalesce(F.col("text"), F.lit("")))
        vectors = texts.withColumn("_vec", self.encoder(F.col("text")))
        scored = md.label_reviews(vectors, model, vec_col="_vec", keep=["partition", "offset", "id", "text"])
        scored = scored.persist()
        try:
            scored.show(self.preview_rows, truncate=False)
            stored_tables.write_batch(scored, self.table_root, batch_id=batch_id)
            self.versions.append((batch_id, model.version))
        finally:
            scored.unpersist()
        if self.after_batch:
            self.after_batch(batch_id)


def start_scoring(messages: DataFrame, sink: ScoringSink, checkpoint: str, name: str = "review_scoring",
                  trigger: str = REVIEW_TRIGGER, drain: bool = True) -> StreamingQuery:
    """Start the scoring query; the champion is validated before the first batch."""
    sink.resolver.current()
    writer = messages.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=trigger)
    return writer.start()


def run_with_idle_stop(query: StreamingQuery, sink: ScoringSink,
                       idle_seconds: float = REVIEW_IDLE_STOP_SECONDS, poll: float = 0.5) -> None:
    """Run until the query ends, or stop it ``idle_seconds`` after the last non-empty
    batch began; a running batch is always allowed to finish."""
    while query.isActive:
        query.awaitTermination(poll)
        last = sink.last_nonempty_start
        if last is not None and time.monotonic() - last > idle_seconds and query.isActive:
            while query.status.get("isTriggerActive"):
                time.sleep(0.1)
            query.stop()
    if query.exception():
        raise query.exception()
