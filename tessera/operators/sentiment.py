"""Sentiment-table operators: the repeatable sample and the dashboard figures.

The sentiment table holds the review ``text`` and one label per aspect, each meant to be
``POS``, ``NEU`` or ``NEG``. Only exact labels are counted; :func:`label_audit` lists the
rest so that undercounts are visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.constants import ASPECTS, SEED, SENTIMENT_SAMPLE_ROWS, SENTIMENTS
from tessera.functions.encoding import null_marked

RESULT_COLUMNS = ["text", *ASPECTS]


def sample(results: DataFrame, n: int = SENTIMENT_SAMPLE_ROWS, seed: int = SEED) -> DataFrame:
    """A repeatable uniform sample of ``n`` rows without replacement, numbered by ``seq``.

    Rows are ordered by the MD5 of the seed and their nine values (nulls as ``\\N``,
    joined by U+001F), then by that string; the first ``n`` are kept. The cut is a
    top-k, so each task forwards at most ``n`` rows.
    """
    key = F.concat_ws("\u001f", F.lit(str(seed)), *[null_marked(F.col(c)) for c in RESULT_COLUMNS])
    keyed = results.select(*RESULT_COLUMNS).withColumn("_key", key).withColumn("_hash", F.md5("_key"))
    top = keyed.orderBy("_hash", "_key").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("_hash", "_key")).cast("int").alias("seq"), *RESULT_COLUMNS
    )


def aspect_counts(rows: DataFrame) -> DataFrame:
    """24 rows: how many rows hold exactly each sentiment in each aspect column, zero-filled."""
    cells = [(a, s) for a in ASPECTS for s in SENTIMENTS]
    one = rows.agg(*[F.count_if(F.col(a) == F.lit(s)).alias(f"{a}|{s}") for a, s in cells])
    return one.select(
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("aspect"), F.lit(s).alias("sentiment"), F.col(f"`{a}|{s}`").alias("reviews"))
            for a, s in cells
        ])).alias("r")
    ).select("r.*")


def overall_mix(counts: DataFrame) -> DataFrame:
    """Three rows: each sentiment's total over all aspects and its share."""
    per_label = counts.agg(*(F.sum(F.when(F.col("sentiment") == s, F.col("reviews")).otherwise(0)).alias(s)
                             for s in SENTIMENTS))
    return per_label.select(F.inline(shares({s: F.col(s) for s in SENTIMENTS})))


def shares(labels: dict[str, Column]) -> Column:
    """One struct for each sentiment: its number of labels and its share of all."""
    total = sum(labels.values(), F.lit(0)).cast("double")
    return F.array(*(F.struct(F.lit(s).alias("sentiment"), n.cast("bigint").alias("labels"),
                              F.try_divide(n.cast("double"), total).alias("share")) for s, n in labels.items()))


def last_rows(sampled: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows of the sample with the largest ``seq``, in ``seq`` order."""
    return sampled.orderBy(F.col("seq").desc()).limit(n).orderBy("seq")


def label_audit(results: DataFrame) -> DataFrame:
    """Per aspect column, every stored value that is not exactly POS, NEU or NEG."""
    long = results.select(
        F.explode(F.array(*[F.struct(F.lit(a).alias("aspect"), F.col(a).alias("value")) for a in ASPECTS])).alias("c")
    ).select("c.*")
    return (
        long.where(F.col("value").isNull() | ~F.col("value").isin(*SENTIMENTS))
        .groupBy("aspect", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def mix_estimate(results: DataFrame, n: int = SENTIMENT_SAMPLE_ROWS, seed: int | None = None) -> DataFrame:
    """Estimated overall shares of POS, NEU and NEG from ``n`` rows drawn uniformly.

    Each row draws a uniform random number; the ``n`` smallest are kept (a top-k), so
    the draw is uniform without replacement and costs one pass over the table.
    """
    drawn = results.select(*ASPECTS).withColumn("_u", F.rand(seed) if seed is not None else F.rand())
    picked = drawn.orderBy("_u").limit(n).agg(F.count("*").alias("sampled_rows"), *(
        sum((F.count_if(F.col(a) == s) for a in ASPECTS), F.lit(0)).alias(s) for s in SENTIMENTS))
    return picked.select("sampled_rows", F.inline(shares({s: F.col(s) for s in SENTIMENTS}))).select(
        "sentiment", F.coalesce(F.col("share"), F.lit(0.0)).alias("share"), "sampled_rows")


def shop_sentiment(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Per shop and aspect: its reviews, those with a stored label, and the shares of each label among them.

    ``lines`` holds ``shop`` and ``review``; stored rows have no id, so they are found by
    their text. Both sides are reduced to one row per text first, as a few short texts make up
    a large part of either.
    """
    cells = F.array(*(F.struct(F.lit(a).alias("aspect"), *(
        F.count_if(F.col(a) == s).alias(s.lower()) for s in SENTIMENTS)) for a in ASPECTS))
    labels = stored.where("text is not null").groupBy("text").agg(cells.alias("cells"))
    texts = lines.where("review is not null").groupBy("shop", F.col("review").alias("text")).agg(F.count("*").alias("n"))
    nothing = F.array(*(F.struct(F.lit(a).alias("aspect"), *(F.lit(0).cast("bigint").alias(s.lower()) for s in SENTIMENTS))
                        for a in ASPECTS))
    rows = texts.join(labels, "text", "left").select("shop", "n", F.explode(F.coalesce("cells", nothing)).alias("c"))
    total = F.col("c.pos") + F.col("c.neu") + F.col("c.neg")
    return rows.groupBy("shop", F.col("c.aspect").alias("aspect")).agg(
        F.sum("n").alias("reviews"), F.sum(F.when(total > 0, F.col("n")).otherwise(0)).alias("scored"),
        *(F.sum(F.when(total > 0, F.col("n") * F.col(f"c.{s.lower()}") / total).otherwise(0.0)).alias(s.lower())
          for s in ("POS", "NEU", "NEG")))
