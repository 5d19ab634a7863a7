"""Streaming jobs: the frame and review consumers, over Kafka or a replayed topic table."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.constants import ASPECTS, FRAME_MAX_OFFSETS, FRAME_TOPIC, REVIEW_MAX_OFFSETS, REVIEW_TOPIC
from tessera.operators.reviews import Encoder
from tessera.plans.retrain import Registry, registry_for, retrain_cycle
from tessera.session import run_folder
from tessera.sources import stored_tables
from tessera.sources.tables import read_table, table_path
from tessera.sources.topics import capped_stream, kafka_stream, table_stream
from tessera.streaming import frames as sf
from tessera.streaming.reviews import SCORED, ChampionResolver, ScoringSink, run_with_idle_stop, start_scoring


def frame_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the frame topic into a new count table, repeats dropped within each batch."""
    work = run_folder(spark, "frame-ingest")
    return sf.ingest_table(spark, table_path(folder, "frame_messages"), f"{work}/counts", f"{work}/checkpoint")


def frame_stream_ingest_deduped(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the frame topic into a new count table storing every frame key once."""
    work = run_folder(spark, "frame-ingest-deduped")
    return sf.ingest_table(spark, table_path(folder, "frame_messages"), f"{work}/counts", f"{work}/checkpoint",
                           deduped=True, reject_root=f"{work}/rejects")


def score_stream(messages: DataFrame, registry: Registry, table_root: str, checkpoint: str,
                 drain: bool = True, encoder: Encoder | None = None,
                 after_batch: Callable[[int], None] | None = None) -> ScoringSink:
    """Score a review stream into ``table_root``, the champion looked up in ``registry``
    at every micro-batch, until it is drained or has been idle for the stop period.
    ``encoder`` maps a text column to the 32-number vector (default: feature hashing);
    ``after_batch`` is called between micro-batches."""
    sink = ScoringSink(table_root, ChampionResolver(registry.heads, registry.decisions), encoder, after_batch=after_batch)
    query = start_scoring(messages, sink, checkpoint, drain=drain)
    run_with_idle_stop(query, sink)
    return sink


def _score_topic(spark: SparkSession, folder: str, work: str) -> DataFrame:
    stream = table_stream(spark, table_path(folder, "review_messages"))
    score_stream(stream, registry_for(spark, folder, work), f"{work}/results", f"{work}/checkpoint")
    return stored_tables.read(spark, f"{work}/results", SCORED)


def review_stream_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the review topic, labelling every message with the champion of its batch."""
    return _score_topic(spark, folder, run_folder(spark, "review-scoring"))


def review_stream_hot_swap(spark: SparkSession, folder: str) -> DataFrame:
    """Score the review topic against a model registry that promotions may change meanwhile.

    Every micro-batch looks the champion up again in the registry (the head and decision
    tables plus the run's own model store and decision log, where the retraining cycle
    writes), so a promotion committed before a batch starts is used by that batch.
    """
    scored = _score_topic(spark, folder, run_folder(spark, "review-hot-swap"))
    return scored.select("partition", "offset", "model_version", *ASPECTS)


def review_model_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """The review service in one run: label half of the topic, retrain and decide, and let the winner label the rest.

    The retraining runs between two micro-batches of the one streaming query, on the registry that the query
    looks its champion up in. One row: both models with their F1, the decision, the model that serves
    from then on, and how many messages were labelled before and after the decision.
    """
    work = run_folder(spark, "review-service")
    registry = registry_for(spark, folder, work)
    old_model = registry.champion()
    decisions = []

    def retrain(batch_id: int) -> None:
        if not decisions:
            decisions.append((batch_id, retrain_cycle(spark, folder, registry).first()))

    messages = read_table(spark, folder, "review_messages", "offset").count()
    stream = capped_stream(spark, table_path(folder, "review_messages"), max(1, math.ceil(messages / 2)))
    score_stream(stream, registry, f"{work}/results", f"{work}/checkpoint", after_batch=retrain)
    retrain(-1)  # without any message there was no batch to follow
    batch_id, decision = decisions[0]
    batches = T.StructType().add("batch_id", "long")
    scored = stored_tables.read(spark, f"{work}/results", batches).agg(
        F.count_if(F.col("batch_id") <= batch_id).alias("scored_before"), F.count_if(F.col("batch_id") > batch_id).alias("scored_after"))
    return scored.select(
        F.lit(old_model).alias("old_model"), F.lit(decision["challenger"]).alias("new_model"),
        F.lit(decision["old_f1"]).alias("old_f1"), F.lit(decision["new_f1"]).alias("new_f1"),
        F.lit(decision["status"]).alias("status"), F.lit(decision["champion"]).alias("serving_model"), "scored_before", "scored_after")


def ingest_frames_from_kafka(spark: SparkSession, servers: str, table_root: str, checkpoint: str,
                             deduped: bool = False, drain: bool = True, deadline_seconds: float | None = None,
                             topic: str | None = None, max_offsets: int | None = None) -> None:
    """Run the frame consumer against a Kafka topic with its defaults: the earliest
    offset, at most 50 messages per micro-batch (``max_offsets``; raise it for large
    topics), a 10 s trigger when not draining, and failure on lost offsets."""
    stream = kafka_stream(spark, servers, topic or FRAME_TOPIC, max_offsets=max_offsets or FRAME_MAX_OFFSETS,
                          fail_on_data_loss=True)
    if deduped:
        query = sf.start_deduped_ingest(stream, table_root, f"{table_root}_rejects", checkpoint, drain=drain)
    else:
        query, _ = sf.start_frame_ingest(stream, table_root, checkpoint, drain=drain)
    sf.run_until_done(query, deadline_seconds)


def score_reviews_from_kafka(spark: SparkSession, servers: str, registry: Registry, table_root: str,
                             checkpoint: str, drain: bool = False, topic: str | None = None,
                             max_offsets: int | None = None, encoder: Encoder | None = None) -> ScoringSink:
    """Run the review consumer against a Kafka topic with its defaults: the earliest
    offset, at most 5 messages per micro-batch (``max_offsets``), a 5 s trigger,
    tolerance of lost offsets, and a stop 120 s after the last non-empty batch began.
    Pass the registry the retraining cycle writes to, so promotions reach the stream."""
    stream = kafka_stream(spark, servers, topic or REVIEW_TOPIC, max_offsets=max_offsets or REVIEW_MAX_OFFSETS,
                          fail_on_data_loss=False)
    return score_stream(stream, registry, table_root, checkpoint, drain=drain, encoder=encoder)
