"""Quality rules: in-text counts, and lines that recur across the documents of a host.

A line that many different documents of one host carry (a banner, a notice, a menu) says
nothing about any of them. Lines are compared by a hash of their lower-cased words. A line
of several words is removed when ``min_texts`` of the host's different texts carry it, however
large the host is; a shorter one, which may recur by chance, only if they are more than
``share`` of the host's texts as well. Copies of one text count once, so a much copied text
keeps its lines. So does an edited copy: lines below ``share`` stay in a text that they make up
more than half of. A document that keeps less than ``min_left`` of its words is depleted and
rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow_text import IS_SPACE, Slice, range_hashes, slices, window_hashes
from tessera.session import written
from tessera.sources.tables import read_table

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True
REPEAT_WINDOW = 5
#: Bytes of text judged at a time. Each takes some sixty bytes of working memory.
STEP_BYTES = 1 << 18

LINES = "array<bigint>"
COUNTED_LINES = "array<struct<line: bigint, words: bigint>>"
#: Words from which a line is not expected to recur by chance.
SEVERAL_WORDS = 4
VERDICT = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
           "n_removed_lines bigint, n_left_words bigint, clean_text string")


def line_hashes(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the lower-cased words of every line, and its number of words."""
    starts, ends = part.lines
    first = np.searchsorted(part.words[0], starts)
    last = np.maximum(np.searchsorted(part.words[0], ends), first)
    return range_hashes(part.word_hashes(lower=True), first, last), last - first


def distinct_line_hashes(texts: pa.Array) -> pa.Array:
    """Per text, the distinct hashes of its lines that hold a word, each with its number of words."""
    counts, values, sizes = [np.zeros(1, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for part in slices(texts, STEP_BYTES):
        hashes, words = line_hashes(part)
        keep = words > 0
        pairs, first = np.unique(np.rec.fromarrays([part.line_text[keep], hashes[keep].view(np.int64)]), return_index=True)
        counts.append(np.bincount(pairs.f0, minlength=len(part)))
        values.append(pairs.f1)
        sizes.append(words[keep][first].astype(np.int64))
    offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
    lines = pa.StructArray.from_arrays([pa.array(np.concatenate(values)), pa.array(np.concatenate(sizes))], ["line", "words"])
    return pa.ListArray.from_arrays(offsets, lines)


def repeated_line_count(part: Slice) -> np.ndarray:
    """Per text, lines with a word that equal an earlier line."""
    starts, ends = part.lines
    first = np.searchsorted(part.words[0], starts)
    keep = np.searchsorted(part.words[0], ends) > first
    text = part.line_text[keep]
    hashes = range_hashes(part.data.astype(np.uint64) + np.uint64(1), starts[keep], ends[keep])
    distinct = np.unique(np.rec.fromarrays([text, hashes]))
    return np.bincount(text, minlength=len(part)) - np.bincount(distinct.f0, minlength=len(part))


def repeated_word_count(part: Slice) -> np.ndarray:
    """Per text, words inside windows of five words that occur twice or more in it."""
    text = part.word_text
    hashes, first = window_hashes(part.word_hashes(), text, REPEAT_WINDOW)
    keys = hashes + text[first].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(part), np.int64)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    starts = first[twice[at] == keys]
    edges = np.zeros(len(text) + 1, np.int64)
    edges[starts] += 1
    edges[starts + REPEAT_WINDOW] -= 1
    return np.bincount(text[np.cumsum(edges[:-1]) > 0], minlength=len(part))


def judge_texts(texts: pa.Array, common: pa.Array) -> pa.Array:
    """Counts of every text, and the text without the lines whose hashes are in its ``common`` list."""
    columns: list[list[np.ndarray]] = [[] for _ in range(7)]
    clean: list[bytes | None] = []
    at = 0
    for part in slices(texts, STEP_BYTES):
        n = len(part)
        begins = np.flatnonzero((part.data & 0xC0) != 0x80)
        spaces = np.flatnonzero(IS_SPACE[part.data])
        n_words = np.bincount(part.word_text, minlength=n)
        hashes, words = line_hashes(part)
        drop = np.zeros(len(hashes), bool)
        lists = common.slice(at, n)
        listed = np.unique(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)).view(np.uint64)
        if len(listed):
            bounds = np.searchsorted(part.line_text, np.arange(n + 1))
            for i in np.unique(part.line_text[np.isin(hashes, listed) & (words > 0)]):
                own = np.array(lists[int(i)].as_py() or [], np.int64).view(np.uint64)
                lines = slice(bounds[i], bounds[i + 1])
                drop[lines] = np.isin(hashes[lines], own) & (words[lines] > 0)
        removed = np.bincount(part.line_text[drop], minlength=n)
        gone = np.bincount(part.line_text[drop], weights=words[drop], minlength=n).astype(np.int64)
        for column, values in zip(columns, (
                n_words, part.per_text(begins) - part.per_text(spaces),
                part.per_text(np.flatnonzero(IS_SYMBOL[part.data])), repeated_line_count(part),
                repeated_word_count(part), removed, n_words - gone)):
            column.append(values)
        clean += [None] * n
        starts, ends = part.lines
        for i in np.flatnonzero(removed):
            lines = bounds[i] + np.flatnonzero(~drop[bounds[i] : bounds[i + 1]])
            clean[at + i] = b"\n".join(part.data[starts[k] : ends[k]].tobytes() for k in lines)
        at += n
    names = [c.split()[0] for c in VERDICT.split(", ")]
    arrays = [pa.array(np.concatenate(c) if c else [], pa.int64()) for c in columns]
    return pa.StructArray.from_arrays([*arrays, pa.array(clean, pa.binary()).cast(pa.string())], names)


def common_lines(docs: DataFrame, share: float = 0.05, min_texts: int = 20) -> DataFrame:
    """(host, text_key, lines): for each different text with lines to remove, their hashes.

    Lines are counted and matched as rows, so neither a host's number of texts nor that of its
    common lines has to fit in one place.
    """
    hashes = F.arrow_udf(distinct_line_hashes, COUNTED_LINES)
    texts = written(docs.where("text is not null").select(
        F.coalesce("source", F.lit("")).alias("host"), F.xxhash64("text").alias("text_key"),
        hashes("text").alias("lines")).dropDuplicates(["host", "text_key"]), "text-lines")
    total = F.aggregate("lines", F.lit(0).cast("bigint"), lambda n, x: n + x.words)
    seen = texts.select("host", "text_key", total.alias("n_words"), F.explode("lines").alias("l")).select(
        "host", "text_key", "n_words", "l.*")
    hosts = texts.groupBy("host").agg(F.count("*").alias("texts"))
    counts = seen.groupBy("host", "line").agg(F.count("*").alias("n"), F.max("words").alias("line_words"))
    frequent = F.col("n") > share * F.col("texts")
    common = counts.where(F.col("n") >= min_texts).join(hosts, "host").where(
        frequent | (F.col("line_words") >= SEVERAL_WORDS)).select("host", "line", frequent.alias("frequent"))
    found = seen.join(written(common, "common-lines"), ["host", "line"]).groupBy("host", "text_key").agg(
        F.collect_list("line").alias("every"), F.collect_list(F.when(F.col("frequent"), F.col("line"))).alias("certain"),
        F.sum(F.when(F.col("frequent"), 0).otherwise(F.col("words"))).alias("others"), F.max("n_words").alias("n_words"))
    lines = F.when(2 * F.col("others") <= F.col("n_words"), F.col("every")).otherwise(F.col("certain"))
    return found.select("host", "text_key", lines.alias("lines")).where(F.size("lines") > 0)


def judge_documents(docs: DataFrame, share: float = 0.05, min_texts: int = 20, min_left: float = 0.1) -> DataFrame:
    """``docs`` with a struct column ``quality``: counts, ``clean_text``, ``base_failed`` and ``kept``.

    ``docs`` has text and source; other columns pass through unless they are named
    ``quality``. A null text has no words and fails; a null source is a host of its own.
    """
    lines = written(common_lines(docs, share, min_texts), "lines-to-remove")
    # Not declared deterministic, or Spark would judge once to filter and once more to keep the clean text.
    judge = F.arrow_udf(judge_texts, VERDICT).asNondeterministic()
    host = F.coalesce(docs["source"], F.lit(""))
    lines = lines.select(F.col("host").alias("_host"), F.col("text_key").alias("_text"), F.col("lines").alias("_lines"))
    # Joined the same way at every size; a text with many copies is split by the skew join.
    out = docs.hint("merge").join(lines, (host == F.col("_host")) & (F.xxhash64(docs["text"]) == F.col("_text")), "left")
    out = out.withColumn("quality", judge("text", F.coalesce("_lines", F.array().cast(LINES)))).drop("_host", "_text", "_lines")
    q = F.col("quality")
    failed = (q.n_words < 10) | (100 * q.n_repeat_words > 20 * q.n_words)
    depleted = q.n_left_words < min_left * q.n_words
    return out.withColumn("quality", q.withField("clean_text", F.coalesce(q.clean_text, F.col("text")))
                          .withField("base_failed", failed).withField("kept", ~failed & ~depleted))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "source")
    return judge_documents(docs).select(
        "doc_id", *(f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "n_removed_lines", "n_left_words")))
