"""Near-duplicate documents: a Jaccard join of n-gram sets through prefix trees.

A document is the set of hashes of its word n-grams, in ascending order. The join finds every
pair of documents that share at least ``percent`` % of their n-grams, in three steps.

1. Candidates. The members of a set in their order, seen as a ring, have as many runs of ``RUN``
   consecutive members as there are members. Each member that only one of two sets has breaks
   ``RUN`` of these at most, so of two similar sets a known share of the runs is whole. Every set
   lists its runs with the smallest hashes, just so many that one of them must be whole: no link
   can be missed. Sets with a listed run in common form groups; most documents share none with
   any other and are done.
2. Each group's sets are stored in a prefix tree and searched for links. Groups are dealt out
   in blocks of a bounded number of n-grams; a group over that bound is split, and each task
   gets two of its blocks.
3. The links are followed to connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow_text import Slice, mix, slices, window_hashes
from tessera.llm.components import connected_components
from tessera.llm.prefix_tree import linked_pairs
from tessera.session import written
from tessera.sources.tables import read_table

#: Bits of an n-gram's hash; the rest of a 64-bit number holds the text's place in its slice.
GRAM_BITS = 52
#: Members in a run. With longer ones fewer sets that merely quote each other meet, but every set lists more.
RUN = 3
#: Listed runs that one task compares, and that are dealt out at a time.
TASK_RUNS = 1_000_000
#: A listed run on its way to its task: the upper bytes of its hash, and the key of its set.
LISTED = np.dtype([("run", "V5"), ("key", "<i8")])
#: N-grams in a block of sets that one task holds, and that it gets two of.
BLOCK_GRAMS = 1_000_000
#: Hash buckets of doc_id by which texts are sifted before they are joined with the candidates.
BUCKETS = 1 << 20


def gram_sets(part: Slice, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of all texts, one after the other, where each text starts in them, and keys of the sets.

    A text with fewer than n words has its whole sequence as its one n-gram.
    """
    text = part.word_text
    hashes = part.word_hashes(lower=True)
    grams, first = window_hashes(hashes, text, n)
    words = np.bincount(text, minlength=len(part))
    short = (words[text] < n) if len(text) else np.zeros(0, bool)
    if short.any():
        starts = np.flatnonzero(short & (np.diff(text, prepend=-1) != 0))
        whole = [mix(np.uint64(0x51ED270B) * np.arange(1, 1 + words[text[i]], dtype=np.uint64)
                     ^ hashes[i : i + words[text[i]]]).sum() for i in starts]
        grams, first = np.concatenate([grams, np.array(whole, np.uint64)]), np.concatenate([first, starts])
    placed = np.unique(text[first].astype(np.uint64) << np.uint64(GRAM_BITS) | grams >> np.uint64(64 - GRAM_BITS))
    members = placed & np.uint64((1 << GRAM_BITS) - 1)
    sizes = np.bincount((placed >> np.uint64(GRAM_BITS)).astype(np.int64), minlength=len(part))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(members))])[starts]
    return members, starts, mix((sums[1:] - sums[:-1]) ^ sizes.astype(np.uint64)).view(np.int64)


def run_length(percent: int) -> int:
    """Members that some run of two sets at the limit has in common at least."""
    return max(1, math.ceil(percent / (100 - percent)))


def runs(members: np.ndarray, length: int) -> np.ndarray:
    """Hashes of a set's runs, in order. A set shorter than a run has none: only an equal set is as similar."""
    n = len(members)
    if n < length:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + length, np.uint64)
    spread = mix(members)
    np.cumsum(np.concatenate([spread, spread[: length - 1]]), out=sums[1:])
    return np.unique(mix(sums[length:] - sums[:n]))


def listed_runs(members: np.ndarray, percent: int) -> np.ndarray:
    """The runs with the smallest hashes: one more than a set as similar as ``percent`` % can break."""
    length = min(RUN, run_length(percent))
    return runs(members, length)[: len(members) * length * (100 - percent) // 100 + 1]


def dealt_runs(batches: Iterator[pa.RecordBatch], n: int, percent: int, tasks: int) -> Iterator[pa.RecordBatch]:
    """The listed runs of all different sets of a batch, packed by the task that compares them."""
    for batch in batches:
        seen: set[int] = set()
        found, keys, waiting = [], [], 0
        for part in [*slices(batch.column(0)), None]:
            if part is not None:
                members, starts, key = gram_sets(part, n)
                for i, k in enumerate(key.tolist()):
                    if k not in seen:
                        seen.add(k)
                        found.append(listed_runs(members[starts[i] : starts[i + 1]], percent))
                        keys.append(k)
                        waiting += len(found[-1])
            if waiting > (TASK_RUNS if part is not None else 0):
                hashes = np.concatenate(found)
                rows = np.empty(len(hashes), LISTED)
                rows["run"] = np.ascontiguousarray(hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, 3:]).view("V5").ravel()
                rows["key"] = np.repeat(np.array(keys, np.int64), [len(f) for f in found])
                task = (hashes % np.uint64(tasks)).astype(np.int64)
                rows, ends = rows[np.argsort(task, kind="stable")], np.cumsum(np.bincount(task, minlength=tasks))
                offsets = np.append(0, ends * LISTED.itemsize).astype(np.int32)
                packed = pa.Array.from_buffers(pa.binary(), tasks, [None, pa.py_buffer(offsets), pa.py_buffer(rows)])
                listed = pa.RecordBatch.from_arrays([pa.array(np.arange(tasks)), packed], ["task", "runs"])
                yield listed.filter(pa.array(np.diff(offsets) > 0))
                found, keys, waiting = [], [], 0


def sets_that_meet(table: pa.Table) -> pa.Table:
    """Of the sets that list the same run, the one with the smallest key (a) and each other (b)."""
    rows = np.frombuffer(b"".join(table["runs"].to_pylist()), LISTED)
    run = np.zeros((len(rows), 8), np.uint8)
    run[:, :5] = np.ascontiguousarray(rows["run"]).view(np.uint8).reshape(-1, 5)
    run = run.view("<u8").ravel()
    order = np.argsort(run)
    run, keys = run[order], rows["key"][order]
    first = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
    smallest = np.repeat(np.minimum.reduceat(keys, first), np.diff(first, append=len(keys)))
    met = np.flatnonzero(smallest != keys)
    return pa.table({"a": smallest[met], "b": keys[met]}).group_by(["a", "b"]).aggregate([])


def lists_of(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *values]))


def describe_sets(texts: pa.Array, n: int) -> pa.Array:
    """Size and key of every text's n-gram set."""
    sizes, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for part in slices(texts):
        _, starts, key = gram_sets(part, n)
        sizes.append(np.diff(starts))
        keys.append(key)
    return pa.StructArray.from_arrays([np.concatenate(sizes), np.concatenate(keys)], ["size", "key"])


def link_sets(table: pa.Table, percent: int) -> pa.Table:
    """Links within each group (column ``root``) of the sets that one task has got."""
    roots = table["root"].to_numpy()
    keys = table["key"].to_numpy()
    grams = table["grams"].combine_chunks()
    links: list[tuple[int, int]] = []
    order = np.lexsort((keys, roots))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (np.diff(keys[order]) != 0) | (np.diff(roots[order]) != 0)
    order = order[fresh]
    for group in np.split(order, np.flatnonzero(np.diff(roots[order])) + 1):
        if len(group) > 1:
            sets = [grams[int(i)].values.to_numpy().view(np.uint64) for i in group]
            found = [runs(s, run_length(percent)) for s in sets]
            links += [(int(keys[group[a]]), int(keys[group[b]])) for a, b in linked_pairs(sets, found, percent)]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame, n: int = 4, percent: int = 85, every_run: bool = True) -> DataFrame:
    """(doc_id, size, key, component_id) of every row of ``docs`` (doc_id, text).

    ``size`` is the number of different n-grams, ``key`` is equal for equal sets, and
    ``component_id`` the smallest doc_id that links lead to. A text without words links with
    nothing. Rows may repeat. Rows without doc_id link others but never name a component.
    No link is missed, whatever ``every_run`` says: it has no effect any more, and stays for callers that pass it.
    """
    describe = F.arrow_udf(lambda texts: describe_sets(texts, n), "size bigint, key bigint")
    docs = docs.select("doc_id", "text")
    sets = written(docs.select("doc_id", describe("text").alias("s")).select("doc_id", "s.*"), "gram-sets")
    classes = sets.where("size > 0").groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("size").alias("size"))

    members = sets.agg(F.sum("size")).first()[0] or 0
    tasks = math.ceil((members * min(RUN, run_length(percent)) * (100 - percent) / 100 + 1) / TASK_RUNS)
    listed = docs.select("text").mapInArrow(lambda batches: dealt_runs(batches, n, percent, tasks), "task bigint, runs binary")
    candidates = listed.groupBy("task").applyInArrow(sets_that_meet, "a bigint, b bigint").distinct()
    groups = written(connected_components(candidates).withColumnRenamed("node", "key").join(classes, "key"), "groups")

    # Not declared deterministic, or Spark would compute the sets once to filter and once to keep them.
    grams = F.arrow_udf(lambda texts: packed_sets(texts, n), "key bigint, grams array<bigint>").asNondeterministic()
    links = groups.sparkSession.createDataFrame([], "a bigint, b bigint")
    total = groups.agg(F.sum("size")).first()[0]
    if total:
        per_group = groups.groupBy("root").agg(F.ceil(F.sum("size") / BLOCK_GRAMS).alias("blocks"))
        buckets = math.ceil(total / BLOCK_GRAMS)
        block = F.pmod(F.xxhash64("key"), F.col("blocks"))
        others = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda k: F.xxhash64(
            "root", F.least(block, k), F.greatest(block, k)))
        own = F.filter(others, lambda t: t != F.xxhash64("root", block, block))
        task = F.when(F.col("blocks") > 1, own).otherwise(F.array(F.pmod(F.xxhash64("root"), F.lit(buckets))))
        placed = groups.join(per_group, "root").select("key", "root", "first_id", task.alias("tasks"))
        placed = written(placed, "groups")
        # Most texts are in no group. A table of hash buckets, of bounded size, keeps them out of the shuffle.
        place = F.pmod(F.xxhash64("first_id"), F.lit(BUCKETS)).alias("bucket")
        near = docs.withColumnRenamed("doc_id", "first_id").join(F.broadcast(placed.select(place).distinct()), place == F.col("bucket"), "left_semi")
        texts = near.withColumnRenamed("first_id", "doc_id").hint("merge").join(placed, F.col("doc_id").eqNullSafe(F.col("first_id")))
        texts = texts.select("root", "tasks", F.col("key").alias("wanted"), grams("text").alias("g")).where("g.key = wanted")
        links = (texts.select("root", F.explode("tasks").alias("task"), "g.key", "g.grams").groupBy("task")
                 .applyInArrow(lambda table: link_sets(table, percent), "a bigint, b bigint"))
    found = connected_components(links).withColumnRenamed("node", "key")
    rooted = classes.join(found, "key", "left").select("key", "first_id", F.coalesce("root", "key").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return sets.select("doc_id", "size", "key").join(named.select("key", "component_id"), "key", "left").select(
        "doc_id", "size", "key", F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def packed_sets(texts: pa.Array, n: int) -> pa.Array:
    """The n-gram set of every text and its key."""
    keys, sets = [np.zeros(0, np.int64)], []
    for part in slices(texts):
        members, starts, key = gram_sets(part, n)
        keys.append(key)
        sets += np.split(members.view(np.int64), starts[1:-1])
    return pa.StructArray.from_arrays([np.concatenate(keys), lists_of(sets)], ["key", "grams"])


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document: 85 % of the four-word shingles in common."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return near_duplicates(docs).select("doc_id", F.col("size").alias("n_shingles"), "component_id")
