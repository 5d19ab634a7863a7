"""Hard negatives: rows of another label that score close below an anchor's positives.

A score is the exact inner product of two integer vectors. For every eight dimensions of an anchor
the sums of all 256 subsets of its components are computed once. A row is stored as bit planes:
one byte tells which of eight components have a bit set, so it is the index of their sum, and the
sums of all planes, each shifted by its bit, add up to the score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.vector_blocks import matrix, row_blocks, search_in_blocks, usable
from tessera.session import written

POSITIVES = 5
NEGATIVES = 10
#: Limits of a negative's score, in percent of the positive's.
BAND = (30, 90)
#: A vector component is multiplied by this and rounded down.
SCALE = 256
LARGEST_SCORE = 1 << 42
ANCHORS_AT_ONCE, ROWS_AT_ONCE = 64, 8192
FOUND = "anchor_id bigint, target_id bigint, target_score bigint, vec_id bigint, score bigint"


def integers(vectors: np.ndarray) -> np.ndarray:
    """Components as integers, their number a multiple of eight."""
    whole = np.floor(vectors * SCALE).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -whole.shape[1] % 8)))


def bit_planes(whole: np.ndarray, planes: int) -> np.ndarray:
    """(row, plane, group): a byte for each bit of the two's complement and each eight dimensions."""
    bits = (whole[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(group, subset, anchor): the sum of every subset of eight components."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit, None]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """(row, anchor): exact inner products. The highest plane is the sign's and counts as negative."""
    total = np.zeros((len(planes), sums.shape[2]), np.int64)
    for plane in reversed(range(planes.shape[1])):
        total <<= 1
        for group in range(len(sums)):
            looked_up = sums[group].take(planes[:, plane, group], axis=0)
            total += looked_up if plane < planes.shape[1] - 1 else -looked_up
    return total


def floor_of_percent(number: Column, percent: int) -> Column:
    """The whole part of ``percent`` of a whole number, without rounding in between."""
    product = number * percent
    return ((product - F.pmod(product, F.lit(100))) / 100).cast("bigint")


def best_in_band(targets: pa.Table, rows: pa.Table, width: int, planes: int, same_label: bool, most: int) -> pa.Table:
    """For each target the ``most`` best rows between its limits: all of its label, or all of other labels."""
    target = {c: targets[c].to_numpy() for c in ("anchor_id", "label", "target_id", "target_score", "low", "high")}
    order = np.argsort(rows["vec_id"].to_numpy(), kind="stable")
    ids, labels = rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order]
    stored = np.frombuffer(b"".join(rows["planes"].to_pylist()), np.uint8).reshape(len(ids), planes, -1)[order]
    found = []
    by_anchor = np.lexsort((target["anchor_id"], target["label"]))
    label_starts = np.flatnonzero(np.diff(target["label"][by_anchor], prepend=target["label"].min(initial=0) - 1))
    for of_label in np.split(by_anchor, label_starts)[1:]:
        pool = np.flatnonzero((labels == target["label"][of_label[0]]) == same_label)
        anchor_starts = np.flatnonzero(np.diff(target["anchor_id"][of_label], prepend=target["anchor_id"].min() - 1))
        for first in range(0, len(anchor_starts), ANCHORS_AT_ONCE):
            starts = anchor_starts[first : first + ANCHORS_AT_ONCE + 1]
            end = starts[-1] if len(starts) > ANCHORS_AT_ONCE else len(of_label)
            starts = starts[:ANCHORS_AT_ONCE]
            some = of_label[starts[0] : end]
            anchor = np.searchsorted(starts, np.arange(starts[0], end), side="right") - 1
            vectors = targets["embedding"].take(pa.array(of_label[starts]))
            sums = subset_sums(integers(matrix(vectors, width)))
            # Score and place in one number: of equal scores the smaller id is the larger number.
            best = np.full((len(some), most), np.iinfo(np.int64).min)
            for at in range(0, len(pool), ROWS_AT_ONCE):
                part = pool[at : at + ROWS_AT_ONCE]
                score = scores(sums, stored[part]).T[anchor]
                fits = (score >= target["low"][some, None]) & (score <= target["high"][some, None])
                if same_label:
                    fits &= ids[part] != target["anchor_id"][some, None]
                ranked = np.where(fits, score * len(ids) + (len(ids) - 1 - part), np.iinfo(np.int64).min)
                best = np.partition(np.hstack([best, ranked]), -most, axis=1)[:, -most:]
            row, column = np.nonzero(best > np.iinfo(np.int64).min)
            score, place = np.divmod(best[row, column], len(ids))
            found.append(np.column_stack([target["anchor_id"][some][row], target["target_id"][some][row],
                                          target["target_score"][some][row], ids[len(ids) - 1 - place], score]))
    names = [field.split()[0] for field in FOUND.split(", ")]
    return pa.table(list(np.concatenate([np.zeros((0, 5), np.int64), *found]).T), names=names)


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   band: tuple[int, int] = BAND) -> DataFrame:
    """The hardest negatives of every anchor and positive, ranked from 1.

    ``rows`` needs ``vec_id``, ``embedding`` and ``label``. A row's score is the inner product of its
    embedding with the anchor's, both in 256ths rounded down; of equal scores the smaller ``vec_id`` comes
    first. An anchor's positives are its best other rows of the same label; its negatives are the
    best rows of other labels that score within ``band`` percent of the positive.

    Rows without id, label or vector, or with a null or infinite component, take no part. Shorter vectors
    end in zeros. Repeated rows take as many places as they are, but a repeated positive is reported once, and
    of anchors with equal ids only the least row counts. Components too large for exact scores are an error.
    """
    vectors = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding")).select(
        "vec_id", F.col("label").cast("bigint").alias("label"), "embedding", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    size = vectors.agg(F.count("*"), F.max(F.size("embedding")),
                       F.max(F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double")))))).first()
    count, width, largest = size[0], size[1] or 1, int((size[2] or 0) * SCALE) + 1
    if width * largest**2 > LARGEST_SCORE:
        raise ValueError(f"vectors with components up to {size[2]} are too large for exact integer scores")
    planes = largest.bit_length() + 1

    def packed(batch: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in bit_planes(integers(matrix(batch, width)), planes)], pa.binary())

    stored = written(vectors.select("vec_id", "label", F.arrow_udf(packed, "binary")("embedding").alias("planes")), "bit-planes")
    anchors = vectors.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("first")).select(
        F.col("vec_id").alias("anchor_id"), "first.*")

    def best(targets: DataFrame, same_label: bool, most: int) -> DataFrame:
        blocks = row_blocks(count)
        found = search_in_blocks(
            targets, stored, F.xxhash64("anchor_id"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), blocks,
            lambda some, block: best_in_band(some, block, width, planes, same_label, most), FOUND)
        order = Window.partitionBy("anchor_id", "target_id", "target_score").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    everything = {"target_id": F.lit(0).cast("bigint"), "target_score": F.lit(0).cast("bigint"),
                  "low": F.lit(-LARGEST_SCORE), "high": F.lit(LARGEST_SCORE)}
    positive = written(best(anchors.withColumns(everything), True, positives).select(
        F.col("anchor_id").alias("anchor"), F.col("vec_id").alias("target_id"), F.col("score").alias("target_score"))
        .distinct(), "positives")
    positive_score = F.col("target_score")
    targets = anchors.join(positive, F.col("anchor_id") == F.col("anchor")).drop("anchor").withColumns({
        "low": -floor_of_percent(-positive_score, band[0]), "high": floor_of_percent(positive_score, band[1])})
    return best(targets, False, negatives).select(
        "anchor_id", F.col("target_id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("target_score").alias("positive_score"), F.col("score").alias("negative_score"))
