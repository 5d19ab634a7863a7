"""Searching all rows of a vector table for many queries, in blocks that one task can hold.

Queries and rows are dealt into blocks, and every pair of blocks is one task. Copies of the rows
grow with the blocks of queries, copies of the queries with the blocks of rows, so both blocks
are as large as memory allows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 1 << 17
ROWS_PER_BLOCK = 1 << 19
#: Small tables are cut into this many blocks, so that a cluster can share the work.
LEAST_BLOCKS = 32


def usable(vector: Column | str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(x - x == 0, F.lit(False))), F.lit(False))


def row_blocks(rows: int) -> int:
    return max(LEAST_BLOCKS, math.ceil(rows / ROWS_PER_BLOCK))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width).astype(np.float64)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def search_in_blocks(queries: DataFrame, rows: DataFrame, query_key: Column, row_block: Column, blocks: int,
                     search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search`` of every block of ``queries`` in every block of ``rows``.

    Queries are dealt by a hash of ``query_key``; ``row_block`` numbers a row's block from 0 to ``blocks`` - 1.
    """
    query_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
    first = (F.pmod(query_key, F.lit(query_blocks)) * blocks).cast("int")
    tasks = query_blocks * blocks
    left = queries.withColumn("task", F.explode(F.sequence(first, first + (blocks - 1)))).repartitionById(tasks, F.col("task"))
    right = rows.withColumn("task", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(query_blocks - 1)), lambda q: (q * blocks + row_block).cast("int"))))
    right = right.repartitionById(tasks, F.col("task"))
    return left.groupBy("task").cogroup(right.groupBy("task")).applyInArrow(search, schema)
