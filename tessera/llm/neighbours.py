"""The next row of a large table in the order of a number, without sorting it in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 5_000
MOST_BUCKETS = 10_000
STEP = 100


def bucket(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are below ``value``, looked up in two steps."""
    def below(array: Column) -> Column:
        return F.size(F.filter(array, lambda b: b < value))

    coarse = F.greatest(below(F.array(*map(F.lit, bounds[::STEP]))) - 1, F.lit(0)) * STEP
    return coarse + below(F.slice(F.array(*map(F.lit, bounds)), coarse + 1, STEP))


def with_next(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """``rows`` with ``next_<column>`` from the row with the next lower ``key``; the last row gets the first.

    Rows of equal keys follow each other in the order of ``columns``. A row without a key has
    no next row. The keys are cut into ranges at values that occur, and a range also gets a
    copy of the row that follows its last one, so that each range is ordered by itself.
    """
    total, top = rows.agg(F.count(key), F.max(key)).first()
    parts = min(MOST_BUCKETS, math.ceil(total / ROWS_PER_BUCKET))
    shares = [F.lit(i / parts) for i in range(1, parts)]
    cuts = rows.agg(F.percentile_approx(key, F.array(*shares), F.lit(10 * parts))).first()[0] if shares else []
    bounds = sorted({*(cuts or []), *([top] if total else [])}) or [0]
    own = F.when(F.col(key).isNotNull(), bucket(F.col(key), bounds)).otherwise(
        -1 - F.pmod(F.xxhash64(*columns), F.lit(parts + 1)).cast("int"))
    # A bound is the first row of its range. It follows the range above; the highest follows the lowest range.
    follows = F.when(F.col(key) == bounds[-1], 0).when(F.col(key).isin(bounds[:-1]) if len(bounds) <= STEP else
                                                        F.array_contains(F.array(*map(F.lit, bounds[:-1])), F.col(key)), own + 1)
    copies = F.array(F.struct(own.alias("range"), F.lit(0).alias("copy")),
                     F.struct(follows.alias("range"), F.lit(1).alias("copy")))
    placed = rows.withColumn("_at", F.explode(F.filter(copies, lambda c: c.range.isNotNull())))
    order = Window.partitionBy("_at.range").orderBy("_at.copy", F.desc(key), *columns)
    return (placed.withColumns({f"next_{c}": F.when(F.col(key).isNotNull(), F.lead(c).over(order)) for c in columns})
            .where("_at.copy = 0").drop("_at"))
