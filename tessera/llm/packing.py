"""Packing documents into training sequences of several permitted lengths.

Documents are placed longest first, each into the open sequence with the least room that still
holds it. If none does, a new one is opened in the length that costs least for each token it
can be filled with, given what is still to be placed. At the end every sequence shrinks to the
shortest permitted length that holds its contents. The cost of a length grows faster than the
length, as attention does.

Only lengths are moved. They are dealt at random into shards of a bounded size, each packed by
one task; a shard wastes a few part-filled sequences at most.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe
from tessera.session import written
from tessera.sources.tables import read_table

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
#: Length at which the part of the cost that grows with the square equals the linear part.
SQUARE_COST_AT = 8192
SHARD_PIECES = 50_000
PLACES = "bin_id bigint, capacity bigint, doc_id bigint, start bigint, length bigint, offset bigint"


def cost(length: int) -> float:
    """Cost of training on a sequence, padding included."""
    return length * (1 + length / SQUARE_COST_AT)


def pack(lengths: np.ndarray, capacities: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin of every item, its offset there, and the capacity of every bin. No item may exceed the largest capacity."""
    capacities = sorted(capacities)
    order = np.argsort(-lengths, kind="stable")
    ordered = lengths[order]
    # Tokens still to place from each position on, and the first position whose items fit a gap.
    left = np.concatenate([np.cumsum(ordered[::-1])[::-1], [0]]).tolist()
    fits = np.searchsorted(-ordered, -np.arange(capacities[-1] + 1), side="left").tolist()
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacities[-1] + 1)]
    opened, filled = [], []
    rooms = 0  # bit r is set while a bin with room r is open
    for position, (item, length) in enumerate(zip(order.tolist(), ordered.tolist())):
        enough = rooms >> length
        if enough:
            space = length + (enough & -enough).bit_length() - 1
            chosen = room[space].pop()
            if not room[space]:
                rooms ^= 1 << space
        else:
            def price(capacity: int) -> float:
                gap = capacity - length
                return cost(capacity) / (length + min(gap, left[max(position + 1, fits[gap])]) or 1)

            space = min((c for c in capacities if c >= length), key=price)
            chosen = len(opened)
            opened.append(space)
            filled.append(0)
        bins[item], offsets[item] = chosen, filled[chosen]
        filled[chosen] += length
        space -= length
        if not room[space]:
            rooms |= 1 << space
        room[space].append(chosen)
    sizes = np.array(capacities)[np.searchsorted(capacities, filled)] if filled else np.zeros(0, np.int64)
    return bins, offsets, sizes


def pack_documents(lengths: DataFrame, capacities: Sequence[int] = SEQUENCE_LENGTHS) -> DataFrame:
    """Place documents (doc_id, length) in sequences: one row for each piece of a document.

    ``start`` and ``length`` say which of the document's tokens the piece holds, ``offset``
    where they are in the sequence ``bin_id``. A document longer than the longest sequence is
    cut into pieces. One without tokens (length null, 0 or less) has one empty piece. Repeated
    rows are placed as often as they occur.
    """
    longest = max(capacities)
    length = F.greatest(F.coalesce("length", F.lit(0)), F.lit(0)).cast("bigint")
    starts = F.sequence(F.lit(0).cast("bigint"), F.greatest(length - 1, F.lit(0)), F.lit(longest).cast("bigint"))
    pieces = written(lengths.select("doc_id", length.alias("total"), F.explode(starts).alias("start")).select(
        "doc_id", "start", F.least(F.col("total") - F.col("start"), F.lit(longest)).alias("length"),
        F.monotonically_increasing_id().alias("piece")), "pieces")
    shards = max(1, math.ceil(pieces.count() / SHARD_PIECES))

    def place(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        bins, offsets, sizes = pack(table["length"].to_numpy(), capacities)
        return pa.table({
            "bin_id": bins + (key[0].as_py() << 32), "capacity": sizes[bins], "doc_id": table["doc_id"],
            "start": table["start"], "length": table["length"], "offset": offsets})

    shard = F.pmod(F.xxhash64("piece"), F.lit(shards)).cast("bigint")
    return pieces.select(shard.alias("shard"), "doc_id", "start", "length").groupBy("shard").applyInArrow(place, PLACES)


def token_counts(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """(doc_id, length): byte-level BPE tokens of every text, and one token that ends it."""
    tokens = byte_bpe.token_counts(docs, ranks_path or byte_bpe.vocabulary())
    return docs.select("doc_id", (tokens + 1).alias("length"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document placed in training sequences."""
    return pack_documents(token_counts(read_table(spark, folder, "documents", "doc_id", "text")))
