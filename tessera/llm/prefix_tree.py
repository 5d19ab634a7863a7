"""A prefix tree over sets whose members are in one global order, searched for similar sets."""

from __future__ import annotations

import numpy as np

#: Members on one edge of the tree.
STEP = 64


class PrefixTree:
    """Sorted sets stored by their prefixes: sets that begin alike share their first edges.

    An edge carries ``STEP`` members. Every node knows the smallest and the largest size of the
    sets below it. Sets are kept from large to small, so that those which reach a level come first.
    Edges hold the members' ranks; a rank above all others fills the last edge of a set.
    """

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        self.members, ranks = np.unique(np.concatenate(sets), return_inverse=True)
        self.ranks = np.split(ranks, np.cumsum(sizes)[:-1])
        pad = len(self.members)
        self.held = np.zeros(pad + 1, bool)
        self.order = np.argsort(-sizes, kind="stable")
        self.place = np.empty(len(sets), np.int64)
        self.place[self.order] = np.arange(len(sets))
        self.sizes = sizes[self.order]
        self.levels: list[dict[str, np.ndarray]] = []
        node = np.zeros(len(sets), np.int64)
        depth = 0
        while (alive := int(np.searchsorted(-self.sizes, -depth))):
            edges = np.full((alive, STEP), pad, np.int32)
            for row, i in enumerate(self.order[:alive]):
                part = self.ranks[i][depth : depth + STEP]
                edges[row, : len(part)] = part
            keys = np.column_stack([node[:alive].astype(np.int32), edges])
            _, first, which = np.unique(keys.view(np.dtype((np.void, keys.itemsize * (STEP + 1)))).ravel(),
                                        return_index=True, return_inverse=True)
            least, most = np.full(len(first), 1 << 60), np.zeros(len(first), np.int64)
            np.minimum.at(least, which, self.sizes[:alive])
            np.maximum.at(most, which, self.sizes[:alive])
            last = np.where(edges[first] == pad, 0, edges[first]).max(axis=1)
            self.levels.append({"edges": edges[first], "least": least, "most": most, "last": last, "node": which})
            node = which
            depth += STEP

    def similar(self, members: np.ndarray, percent: int, wanted: np.ndarray) -> np.ndarray:
        """Indexes of those of the ``wanted`` sets that share at least ``percent`` % of the union with ``members``.

        The overlap with a prefix is counted once for all sets that share it. A node is left when
        even a match of all that remains, of the sets below it or of ``members``, is too little.
        """
        found = []
        size, depth = len(members), 0
        ranks = np.searchsorted(self.members, members)
        own = ranks[self.members[np.minimum(ranks, len(self.members) - 1)] == members]
        self.held[own] = True
        at = self.place[wanted]
        overlap = np.zeros(len(at), np.int64)
        for level in self.levels:
            if not len(at):
                break
            depth += STEP
            nodes, first, below = np.unique(level["node"][at], return_index=True, return_inverse=True)
            shared = overlap[first] + np.count_nonzero(self.held[level["edges"][nodes]], axis=1)
            left = size - np.searchsorted(ranks, level["last"][nodes], side="right")
            best = shared + np.minimum(np.maximum(level["most"][nodes] - depth, 0), left)
            is_open = (100 + percent) * best >= percent * (size + level["least"][nodes])
            overlap, sizes, is_open = shared[below], self.sizes[at], is_open[below]
            similar = 100 * overlap >= percent * (size + sizes - overlap)
            found.append(at[is_open & similar & (sizes <= depth)])
            further = is_open & (sizes > depth)
            at, overlap = at[further], overlap[further]
        self.held[own] = False
        return self.order[np.concatenate(found)] if found else np.zeros(0, np.int64)


class SharedRuns:
    """Which sets have a run in common, ``runs`` being hashes of every set's runs."""

    def __init__(self, runs: list[np.ndarray]):
        lengths = [len(r) for r in runs]
        _, run = np.unique(np.concatenate(runs), return_inverse=True)
        self.owners = np.repeat(np.arange(len(runs)), lengths)[np.argsort(run, kind="stable")]
        self.sizes = np.bincount(run)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.of = np.split(run, np.cumsum(lengths)[:-1])

    def near(self, i: int, group: np.ndarray) -> np.ndarray:
        """Sets outside the group of ``i`` that may share a run with it: all outside, where listing the sharers costs more."""
        found = self.of[i]
        if self.sizes[found].sum() < len(group):
            sharers = np.unique(np.concatenate([self.owners[:0], *(
                self.owners[a : a + n] for a, n in zip(self.starts[found], self.sizes[found]) if n > 1)]))
            return sharers[group[sharers] != group[i]]
        return np.flatnonzero(group != group[i])


def linked_pairs(sets: list[np.ndarray], runs: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which similar pairs connect.

    ``runs`` holds hashes for every set, and similar sets have at least one in common. A set is
    compared with those that may share a run and that it is not yet connected to. The sets whose
    members are the most common come first: an original connects its copies before these are
    compared. Sets in the largest component wait, since every pair that is left has one outside.
    """
    tree, shared = PrefixTree(sets), SharedRuns(runs)
    ranks = np.concatenate(tree.ranks)
    sizes = np.array([len(s) for s in sets])
    commonness = np.add.reduceat(np.bincount(ranks)[ranks], np.cumsum(sizes) - sizes) / sizes
    pending = np.argsort(-commonness, kind="stable")
    group = np.arange(len(sets))
    pairs = []
    while len(pending):
        counts = np.bincount(group[pending])
        if counts.max() == len(pending):
            break
        at = 0 if counts.max() == 1 else int((group[pending] != counts.argmax()).argmax())
        i = int(pending[at])
        pending = np.delete(pending, at)
        for j in tree.similar(sets[i], percent, shared.near(i, group)):
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                pairs.append((i, int(j)))
    return pairs
