"""Review jobs: the producer's feed, message decoding and tokenisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.constants import MAX_TOKENS, REVIEW_TOPIC
from tessera.operators import datasets as ds
from tessera.operators import reviews as rv
from tessera.session import run_folder, written
from tessera.sources.tables import read_table
from tessera.sources.topics import publish


def review_feed_first_rows(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first ``n`` lines of the review file, as a demo producer sends them."""
    return rv.first_rows(read_table(spark, folder, "review_feed", "line_no", "text", "shop"), n)


def review_publish(spark: SparkSession, folder: str, servers: str | None = None, path: str | None = None) -> DataFrame:
    """Publish one JSON message per line of the review file to the review topic, and return the messages.

    They go to Kafka if ``servers`` are given, acknowledged by all replicas and with retries, otherwise to
    files below ``path`` or a new folder.
    """
    messages = written(rv.publishable_reviews(read_table(spark, folder, "review_feed", "line_no", "text")), "review-messages")
    publish(messages, REVIEW_TOPIC, servers, path or f"{run_folder(spark, 'topic')}/{REVIEW_TOPIC}")
    return messages


def review_message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Id and review text of every message on the review topic."""
    return rv.decode_review_messages(read_table(spark, folder, "review_messages", "partition", "offset", "value"))


def review_id_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Per review id on the topic: messages, exact redeliveries and distinct texts."""
    return rv.id_reuse(read_table(spark, folder, "review_messages", "partition", "offset", "value"))


def review_tokenise(spark: SparkSession, folder: str, max_len: int = MAX_TOKENS) -> DataFrame:
    """Token ids and attention masks of streamed and labelled review texts.

    Streamed texts are keyed by ``partition:offset``, labelled ones by ``row_id``; the
    built-in hashing tokenizer runs in Spark functions (see :func:`tessera.operators.reviews.tokenise_with`
    for a caller's tokenizer).
    """
    stream = rv.decode_review_messages(read_table(spark, folder, "review_messages", "partition", "offset", "value"))
    stream = stream.select(F.lit("stream").alias("source"),
                           F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("key"),
                           F.coalesce(F.col("text"), F.lit("")).alias("text"))
    labelled = ds.cleaned_reviews(read_table(spark, folder, "labelled_reviews", "row_id", "split", "review"))
    labelled = labelled.select(F.lit("labelled").alias("source"), F.col("row_id").cast("string").alias("key"), "text")
    both = stream.unionByName(labelled)
    ids, mask = rv.hashing_tokens(F.col("text"), max_len)
    return both.select("source", "key", ids.alias("input_ids"), mask.alias("attention_mask"))


# --------------------------------------------------------------------------- SQL statements
# What the jobs above return, written as SQL over the tables (one view per table name);
# the test suite runs them with DuckDB and compares.

FIRST_HUNDRED_FEED_LINES_SQL = "SELECT line_no, text, shop FROM review_feed ORDER BY line_no LIMIT 100"


REVIEW_MESSAGES_FROM_FEED_SQL = """
SELECT line_no - 1 AS id, review,
  json_object('id', line_no - 1, 'review', review)::VARCHAR AS value
FROM (SELECT line_no, CASE WHEN text IS NULL OR text = '' OR text IN
        ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE text END AS review
      FROM review_feed)
"""

# A bare NaN review token is not JSON; it is read as the text NaN.
DECODED_REVIEW_MESSAGES_SQL = """
WITH raw AS (SELECT "partition", "offset",
               regexp_replace(decode(value), '"review"\\s*:\\s*NaN(\\s*[,}])', '"review": "NaN"\\1') AS v
             FROM review_messages),
obj AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j FROM raw)
SELECT "partition", "offset",
  CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT', 'VARCHAR', 'DOUBLE') THEN json_extract_string(j, '$.id') END
    AS id,
  CASE WHEN json_type(j, '$.review') = 'VARCHAR' THEN json_extract_string(j, '$.review') END AS text
FROM obj
"""

REVIEW_ID_REUSE_SQL = f"""
WITH decoded AS ({DECODED_REVIEW_MESSAGES_SQL}),
keyed AS (SELECT d.id, d.text, d."offset", m.value FROM decoded d
          JOIN review_messages m ON d."partition" = m."partition" AND d."offset" = m."offset"
          WHERE d.id IS NOT NULL)
SELECT id, count(*)::BIGINT AS messages, (count(*) - count(DISTINCT value))::BIGINT AS redeliveries,
  count(DISTINCT text)::BIGINT AS distinct_texts, min("offset") AS first_offset, max("offset") AS last_offset
FROM keyed GROUP BY id
"""
