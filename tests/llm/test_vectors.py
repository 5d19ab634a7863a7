"""Vector searches against brute force, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.hard_negatives import bit_planes, integers, mine_negatives, scores, subset_sums
from tessera.llm.nearest_vectors import build_index, nearest
from tessera.llm.proximity_graph import DEGREE, build, entry_points, equally_long

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, task string, edges string"


@pytest.fixture(scope="module")
def vectors(spark):
    """Clusters, many copies of one vector, ties, repeated rows, and rows that cannot take part."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(400, 12)) + 2 * rng.integers(0, 3, size=(400, 1))
    points[100:180] = points[7]
    rows = [(i, [float(x) for x in p], int(i % 3)) for i, p in enumerate(points.astype(np.float32))]
    rows[20] = (20, None, 1)
    rows[40] = (40, [1.0, None] + [0.0] * 10, 1)
    rows[60] = (60, [1.0, math.nan] + [0.0] * 10, 1)
    rows[80] = (80, [math.inf] * 12, 1)
    rows[81] = (81, [0.0] * 12, 1)
    rows[82] = (82, [1.5, 2.0], 2)
    rows += [rows[5], rows[7], (None, [1.0] * 12, 0), (500, [1.0] * 12, None)]
    return spark.createDataFrame([r + ("x",) * 3 for r in rows], SCHEMA)


def plain(vectors, labelled: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = [r for r in vectors.collect() if r["vec_id"] is not None and r["embedding"] is not None
            and (r["label"] is not None or not labelled) and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    padded = np.array([r["embedding"] + [0.0] * (12 - len(r["embedding"])) for r in rows])
    return np.array([r["vec_id"] for r in rows]), padded, np.array([r["label"] or 0 for r in rows])


def test_subset_sums_give_exact_inner_products():
    rng = np.random.default_rng(1)
    rows, anchors = integers(rng.normal(size=(50, 13))), integers(rng.normal(size=(7, 13)))
    planes = int(np.abs(rows).max()).bit_length() + 1
    assert (scores(subset_sums(anchors), bit_planes(rows, planes)) == rows @ anchors.T).all()


def test_hard_negatives_match_brute_force(vectors):
    ids, points, labels = plain(vectors, True)
    whole = np.floor(points * 256).astype(int)
    want = set()
    for anchor in np.unique(ids[ids % 20 == 0]):
        own = np.flatnonzero(ids == anchor)[0]
        score = whole @ whole[own]
        order = np.lexsort((ids, -score))
        positives = [i for i in order if labels[i] == labels[own] and ids[i] != anchor][:5]
        for positive in positives:
            inside = [i for i in order if labels[i] != labels[own] and 30 * score[positive] <= 100 * score[i] <= 90 * score[positive]]
            want |= {(anchor, ids[positive], k + 1, ids[i], score[positive], score[i]) for k, i in enumerate(inside[:10])}
    got = mine_negatives(vectors, F.col("vec_id") % 20 == 0).collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)


def test_nearest_vectors_match_brute_force(vectors):
    ids, points, _ = plain(vectors, False)
    some = points.any(axis=1)
    ids, points = ids[some], points[some]
    got = {}
    for row in nearest(build_index(vectors), vectors.where("vec_id % 10 = 0 or vec_id = 7"), 20).orderBy("query_id", "rank").collect():
        got.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    assert set(got) == set(ids[(ids % 10 == 0) | (ids == 7)])
    found = 0
    for query, neighbours in got.items():
        score = points @ points[np.flatnonzero(ids == query)[0]]
        score[ids == query] = -np.inf
        best = np.lexsort((ids, -score))[:20]
        assert [s for _, s in neighbours] == sorted((s for _, s in neighbours), reverse=True) and len(neighbours) == 20
        found += len({i for i, _ in neighbours} & set(ids[best])) / len(set(ids[best]))
        # Copies of one vector tie, and those with the smallest ids are found.
        if query == 7:
            assert [i for i, _ in neighbours] == list(ids[best])
    assert found / len(got) >= 0.95


def test_small_tables_return_every_candidate(vectors):
    few = vectors.where("vec_id < 6").dropDuplicates(["vec_id"])
    assert nearest(build_index(few), few, 20).count() == 30
    assert nearest(build_index(few.limit(0)), few, 20).count() == 0
    assert nearest(build_index(few), few.limit(0), 20).count() == 0
    assert mine_negatives(few.limit(0), F.lit(True)).count() == 0


def test_every_point_of_a_graph_can_be_reached():
    points = equally_long(np.random.default_rng(2).normal(size=(900, 8)))
    edges = build(points)
    assert edges.shape == (901, DEGREE) and (edges[-1] == -1).all()
    reached, front = set(entry_points(edges).tolist()), entry_points(edges)
    while len(front):
        front = np.array([p for p in np.unique(edges[front]) if p >= 0 and p not in reached], int)
        reached |= set(front.tolist())
    assert len(reached) == 900


def test_components_too_large_for_exact_scores_are_an_error(spark):
    rows = spark.createDataFrame([(1, [1e30], 0)], "vec_id bigint, embedding array<float>, label int")
    with pytest.raises(ValueError, match="too large"):
        mine_negatives(rows, F.lit(True))
