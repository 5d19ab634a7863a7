"""Sentiment report jobs over the stored results table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.constants import ASPECTS, SEED, SENTIMENT_SAMPLE_ROWS
from tessera.operators import sentiment as st
from tessera.operators.reviews import published_text
from tessera.sources.tables import read_table


def _results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sentiment_results", *st.RESULT_COLUMNS)


def sentiment_sample(spark: SparkSession, folder: str, n: int = SENTIMENT_SAMPLE_ROWS, seed: int = SEED) -> DataFrame:
    """The repeatable 300-row sample behind the sentiment dashboard."""
    return st.sample(_results(spark, folder), n, seed)


def aspect_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """POS, NEU and NEG counts per aspect over the sample."""
    return st.aspect_counts(st.sample(_results(spark, folder)))


def overall_sentiment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """POS, NEU and NEG totals and shares over the sample."""
    return st.overall_mix(st.aspect_counts(st.sample(_results(spark, folder))))


def sentiment_sample_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The last ten rows of the sample."""
    return st.last_rows(st.sample(_results(spark, folder)), 10)


def aspect_sentiment_counts_full(spark: SparkSession, folder: str) -> DataFrame:
    """POS, NEU and NEG counts per aspect over the whole table."""
    return st.aspect_counts(_results(spark, folder))


def sentiment_mix_full(spark: SparkSession, folder: str) -> DataFrame:
    """POS, NEU and NEG totals and shares over the whole table."""
    return st.overall_mix(st.aspect_counts(_results(spark, folder)))


def sentiment_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored values that are not exact labels, per aspect."""
    return st.label_audit(_results(spark, folder))


def sentiment_mix_estimate(spark: SparkSession, folder: str, n: int = SENTIMENT_SAMPLE_ROWS,
                           seed: int | None = None) -> DataFrame:
    """Estimated label shares from a uniform random sample of rows."""
    return st.mix_estimate(_results(spark, folder), n, seed)


def sentiment_dashboard(spark: SparkSession, folder: str, n: int = SENTIMENT_SAMPLE_ROWS,
                        seed: int = SEED) -> DataFrame:
    """Every sentiment dashboard figure from one draw of the sample.

    Returns one long table ``(panel, item, metric, value)``: per-aspect bars, the
    overall pie and the recent-rows panel (its text in ``item``).
    """
    sampled = st.sample(_results(spark, folder), n, seed).cache()
    counts = st.aspect_counts(sampled)
    bars = counts.select(F.lit("aspect_bars").alias("panel"), F.concat_ws("/", "aspect", "sentiment").alias("item"),
                         F.lit("reviews").alias("metric"), F.col("reviews").cast("string").alias("value"))
    mix = st.overall_mix(counts)
    pie = mix.select(F.lit("overall_pie").alias("panel"), F.col("sentiment").alias("item"),
                     F.explode(F.array(
                         F.struct(F.lit("labels").alias("m"), F.col("labels").cast("string").alias("v")),
                         F.struct(F.lit("share").alias("m"), F.col("share").cast("string").alias("v")),
                     )).alias("kv")).select("panel", "item", F.col("kv.m").alias("metric"), F.col("kv.v").alias("value"))
    recent = st.last_rows(sampled, 10)
    panel = recent.select(
        F.lit("recent_rows").alias("panel"), F.col("seq").cast("string").alias("item"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("m"), F.col(c).alias("v")) for c in st.RESULT_COLUMNS])).alias("kv"),
    ).select("panel", "item", F.col("kv.m").alias("metric"), F.col("kv.v").alias("value"))
    return reduce(DataFrame.unionByName, [bars, pie, panel])


def shop_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """What the reviews of each shop praise or criticise, from the stored labels of their texts."""
    feed = read_table(spark, folder, "review_feed", "line_no", "text", "shop")
    lines = feed.select("shop", published_text(F.col("text")).alias("review"))
    return st.shop_sentiment(lines, read_table(spark, folder, "sentiment_results", "text", *ASPECTS))


# --------------------------------------------------------------------------- SQL statements
# What the jobs above return, written as SQL over the tables (one view per table name);
# the test suite runs them with DuckDB and compares.

_ASPECTS = ["price", "shipping", "outlook", "quality", "size", "shop_service", "general", "others"]
_COLUMNS = ["text", *_ASPECTS]
_KEY = "concat_ws(chr(31), '42', " + ", ".join(f"coalesce({c}, '\\N')" for c in _COLUMNS) + ")"
_SAMPLE = f"""
sample AS (
  SELECT row_number() OVER (ORDER BY md5({_KEY}), {_KEY})::INT AS seq, {", ".join(_COLUMNS)}
  FROM sentiment_results QUALIFY seq <= 300)"""
_CELLS = " UNION ALL ".join(
    f"SELECT '{a}' AS aspect, '{s}' AS sentiment, count(*) FILTER (WHERE {a} = '{s}')::BIGINT AS reviews FROM {{rows}}"
    for a in _ASPECTS for s in ["POS", "NEU", "NEG"])
_MIX = """
mix AS (SELECT sentiment, sum(reviews)::BIGINT AS labels FROM counts GROUP BY sentiment)
SELECT sentiment, labels, CASE WHEN sum(labels) OVER () = 0 THEN NULL ELSE labels / sum(labels) OVER () END AS share
FROM mix"""

HASH_ORDERED_SAMPLE_SQL = f"WITH {_SAMPLE} SELECT * FROM sample"

SAMPLED_ASPECT_SENTIMENT_COUNTS_SQL = f"WITH {_SAMPLE} " + _CELLS.format(rows="sample")

SAMPLED_SENTIMENT_MIX_SQL = f"WITH {_SAMPLE}, counts AS ({_CELLS.format(rows='sample')}), {_MIX}"

LAST_TEN_SAMPLED_ROWS_SQL = f"WITH {_SAMPLE} SELECT * FROM sample WHERE seq > (SELECT max(seq) FROM sample) - 10"

ALL_ROWS_ASPECT_SENTIMENT_COUNTS_SQL = _CELLS.format(rows="sentiment_results")

ALL_ROWS_SENTIMENT_MIX_SQL = f"WITH counts AS ({_CELLS.format(rows='sentiment_results')}), {_MIX}"

NON_LABEL_VALUES_SQL = "SELECT aspect, value, count(*)::BIGINT AS rows FROM (" + " UNION ALL ".join(
    f"SELECT '{a}' AS aspect, {a} AS value FROM sentiment_results" for a in _ASPECTS
) + ") WHERE value IS NULL OR value NOT IN ('POS', 'NEU', 'NEG') GROUP BY aspect, value"
