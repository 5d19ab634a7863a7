"""Approximate nearest neighbours by graphs: an index of shards, each with a graph that a beam search follows.

Every vector of the table is in the index. A search goes through every shard, so what it misses
is missed within a shard, and the share of neighbours found does not depend on the table's size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.proximity_graph import BATCH, beam_search, build, entry_points, equally_long
from tessera.llm.vector_blocks import matrix, row_blocks, search_in_blocks, usable
from tessera.session import written
from tessera.sources.tables import read_table

ROWS_PER_SHARD = 4096
#: Vectors that a search keeps in view. A wider beam finds more and takes longer.
BEAM = 96
INDEX = "block int, shard int, point int, entry boolean, vec_id bigint, embedding array<double>, edges array<int>"


def searchable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows that have both, all components finite and one of them not zero."""
    some = F.exists("embedding", lambda x: x != 0)
    return vectors.where(F.col("vec_id").isNotNull() & usable("embedding") & some).select("vec_id", "embedding")


def link_shard(shard: pa.Table) -> pa.Table:
    """The rows of a shard with their place in its graph. Equal vectors share a point, whose edges its first row has."""
    shard = shard.take(np.argsort(shard["vec_id"].to_numpy(), kind="stable"))
    vectors = matrix(shard["embedding"], max(shard["embedding"].combine_chunks().value_lengths().to_pylist()))
    _, first, point = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    edges = build(equally_long(vectors[first]))
    entry = np.isin(np.arange(len(first)), entry_points(edges))
    leads = np.arange(len(vectors)) == first[point]
    lists = [row[row >= 0].tolist() if lead else None for row, lead in zip(edges[point], leads)]
    return (shard.append_column("point", pa.array(point, pa.int32())).append_column("entry", pa.array(entry[point]))
            .append_column("edges", pa.array(lists, pa.list_(pa.int32()))))


def build_index(vectors: DataFrame) -> DataFrame:
    """The index of all searchable rows of ``vectors`` (``vec_id``, ``embedding``), written below the checkpoint folder."""
    rows = searchable(vectors)
    count = rows.count()
    shards = max(1, math.ceil(count / ROWS_PER_SHARD))
    blocks = min(shards, row_blocks(count))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    dealt = rows.withColumns({"shard": shard, "block": (shard % blocks).cast("int")}).repartitionById(blocks, F.col("block"))
    schema = INDEX.replace("array<double>", rows.schema["embedding"].dataType.simpleString())
    return written(dealt.groupBy("block", "shard").applyInArrow(link_shard, schema), "vector-index")


def search_shard(queries: pa.Table, vectors: np.ndarray, shard: pa.Table, stored: np.ndarray, most: int) -> pa.Table:
    """The ``most`` best rows of one shard for each query."""
    ids, point = shard["vec_id"].to_numpy(), shard["point"].to_numpy()
    rows = np.lexsort((ids, point))
    starts = np.flatnonzero(np.diff(point[rows], prepend=-1))
    copies = np.diff(np.append(starts, len(rows)))
    lists = shard["edges"].take(pa.array(rows)).combine_chunks().drop_null()
    edges = np.full((len(starts) + 1, max(1, int(lists.value_lengths().to_numpy().max(initial=0)))), -1)
    sizes = lists.value_lengths().to_numpy()
    edges[:-1][np.arange(edges.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    entries = np.flatnonzero(shard["entry"].to_numpy(zero_copy_only=False)[rows[starts]])
    points = equally_long(stored[rows[starts]])
    own, repeats = queries["query_id"].to_numpy(), np.unique(ids, return_counts=True)[1].max()
    found = []
    for at in range(0, len(own), BATCH):
        asked = vectors[at : at + BATCH]
        near = beam_search(points, edges, entries, np.column_stack([asked, np.zeros(len(asked))]).astype(np.float32), BEAM)
        query, column = np.nonzero(near >= 0)
        # Of equal vectors those with the smallest ids come first, and some may be the query itself.
        at_point = near[query, column]
        times = np.minimum(copies[at_point], most + repeats)
        query, row = np.repeat(query, times), np.repeat(starts[at_point], times)
        row = rows[row + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)]
        other = ids[row] != own[at + query]
        query, row = query[other], row[other]
        score = np.einsum("nd,nd->n", asked[query], stored[row])
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < most
        found.append(pa.table({"query_id": own[at + query[best]], "vec_id": ids[row[best]], "score": score[best]}))
    return pa.concat_tables(found)


def nearest(index: DataFrame, queries: DataFrame, most: int) -> DataFrame:
    """The ``most`` rows of ``index`` with the largest inner product for each query, all if there are fewer.

    ``queries`` needs ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    which is exact. Rows with the query's own id are left out, and of equal scores the smaller id comes first.

    Rows and queries without id or vector, with a null or infinite component or only zeros take no part.
    Shorter vectors end in zeros. Repeated rows are found as often as they occur; of queries with
    equal ids the least counts.
    """
    asked = searchable(queries).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("embedding").alias("embedding"))
    blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(some: pa.Table, block: pa.Table) -> pa.Table:
        if not some.num_rows or not block.num_rows:
            return schema.empty_table()
        lengths = [t["embedding"].combine_chunks().value_lengths().to_numpy().max() for t in (some, block)]
        vectors, stored, shard = matrix(some["embedding"], max(lengths)), matrix(block["embedding"], max(lengths)), block["shard"].to_numpy()
        members = (np.flatnonzero(shard == number) for number in np.unique(shard))
        return pa.concat_tables([search_shard(some, vectors, block.take(rows), stored[rows], most) for rows in members])

    found = search_in_blocks(asked, index, F.xxhash64("query_id"), F.col("block"), blocks, search,
                             "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str, most: int = 20) -> DataFrame:
    """The nearest neighbours of every embedding whose id is divisible by 20, among all embeddings."""
    vectors = read_table(spark, folder, "embeddings", "vec_id", "embedding")
    return nearest(build_index(vectors), vectors.where("vec_id % 20 = 0"), most)
