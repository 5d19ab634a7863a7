"""A directed proximity graph over the vectors of one shard, built and searched in batches.

All vectors are given one more component that makes them equally long. Then the largest inner
product is also the shortest distance, and a graph built by distance serves both.
"""

from __future__ import annotations

import numpy as np

#: Edges that leave a vector, and the candidates from which they are chosen.
DEGREE = 32
BUILD_BEAM = 64
#: How much closer a kept neighbour must be to a candidate than the vector itself, to make the edge to it needless.
RELAXATION = 1.2
#: Open candidates that a search follows in one step.
STEP = 4
BATCH = 256


def equally_long(vectors: np.ndarray) -> np.ndarray:
    """The vectors with a component that brings each to the length of the longest."""
    squares = np.einsum("nd,nd->n", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(squares.max(initial=0) - squares)]).astype(np.float32)


def beam_search(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """For each query the ``beam`` best points that a search from the entries meets, best first. Missing ones are -1."""
    rows = np.arange(len(queries))[:, None]
    found = np.tile(entries, (len(queries), 1))
    score = queries @ points[entries].T
    followed = np.zeros(found.shape, bool)
    seen = np.zeros((len(queries), len(points) + 1), bool)  # the last column stands for -1, where no edge leads
    seen[:, entries] = seen[:, -1] = True
    while not followed.all():
        order = np.argsort(followed, axis=1, kind="stable")[:, :STEP]  # the best that are still open
        reached = np.where(followed[rows, order], -1, found[rows, order])
        followed[rows, order] = True
        nearby = np.sort(edges[reached].reshape(len(queries), -1), axis=1)
        nearby[(reached < 0).all(axis=1)] = -1
        nearby[:, 1:][nearby[:, 1:] == nearby[:, :-1]] = -1
        nearby[seen[rows, nearby]] = -1
        seen[rows, nearby] = True
        new = nearby >= 0
        values = np.full(nearby.shape, -np.inf, np.float32)
        query, _ = np.nonzero(new)
        values[new] = np.einsum("nd,nd->n", points[nearby[new]], queries[query])
        score, found = np.hstack([score, values]), np.hstack([found, nearby])
        followed = np.hstack([followed, ~new])
        best = np.argsort(-score, axis=1, kind="stable")[:, :beam]
        score, found, followed = score[rows, best], found[rows, best], followed[rows, best]
    return np.where(np.isfinite(score), found, -1)


def diverse(points: np.ndarray, centres: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The edges of each centre: its nearest candidate, then the next one that no kept neighbour is much closer to, and so on."""
    radius = np.einsum("d,d->", points[0], points[0])
    candidates = np.where(candidates == centres[:, None], -1, candidates)
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    vectors = points[candidates]
    away = radius - np.einsum("ncd,nd->nc", vectors, points[centres])
    away[candidates < 0] = np.inf
    order = np.argsort(away, axis=1, kind="stable")
    rows = np.arange(len(centres))[:, None]
    candidates, vectors, away = candidates[rows, order], vectors[rows, order], away[rows, order]
    between = radius - vectors @ vectors.transpose(0, 2, 1)
    kept = np.full((len(centres), DEGREE), -1)
    each = rows[:, 0]
    for slot in range(DEGREE):
        nearest = np.argmin(away, axis=1)
        left = np.isfinite(away[each, nearest])
        if not left.any():
            break
        kept[left, slot] = candidates[each, nearest][left]
        away[RELAXATION**2 * between[each, nearest] <= away] = np.inf
        away[each, nearest] = np.inf
    return kept


def entry_points(edges: np.ndarray) -> np.ndarray:
    """Points from which all others can be reached: the first one, and one of each part that it does not lead to."""
    entries, reached = [], np.zeros(len(edges), bool)
    while not reached[:-1].all():
        entries.append(int(np.argmin(reached)))
        front = np.array(entries[-1:])
        while len(front):
            reached[front] = True
            front = np.unique(edges[front])
            front = front[(front >= 0) & ~reached[front]]
    return np.array(entries)


def build(points: np.ndarray) -> np.ndarray:
    """Edges of every point, -1 where there are fewer, and a last row that stands for -1.

    Points join in growing batches, each linked to those before it. No two points may be equal.
    """
    edges = np.full((len(points) + 1, DEGREE), -1)
    first_point = np.zeros(1, np.int64)
    start, size = 1, 1
    while start < len(points):
        new = np.arange(start, min(start + size, len(points)))
        for part in np.array_split(new, -(-len(new) // BATCH)):
            near = beam_search(points[:start], edges, first_point, points[part], BUILD_BEAM)
            edges[part] = diverse(points, part, near)
        # Every edge also leads back. A point with too many chooses again.
        source, target = np.repeat(new, DEGREE), edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        ends, first, count = np.unique(target, return_index=True, return_counts=True)
        for part in np.array_split(np.arange(len(ends)), -(-len(ends) // BATCH)):
            back = np.full((len(part), DEGREE + count[part].max()), -1)
            back[:, :DEGREE] = edges[ends[part]]
            row = np.repeat(np.arange(len(part)), count[part])
            column = np.arange(len(row)) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
            back[row, DEGREE + column] = source[first[part][row] + column]
            edges[ends[part]] = diverse(points, ends[part], back)
        start += size
        size = min(2 * size, max(1, len(points) // 20))
    return edges
