"""Secrets in documents: fixed patterns, and strings that look random to a character model.

Two Markov models give the probability of each character after the one before it: one learnt
from random strings, one from ordinary identifiers. A long unbroken string whose mean
log-likelihood ratio is above a limit is reported as ``random``. The samples are labelled by the
patterns: what they match is random, the other words of the same documents are ordinary. The
scan itself runs in Spark's expressions alone.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

KEYWORDS = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGNMENT = rf"""({KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds of spans in the order in which they are listed: pattern, and what a match must fulfil.
PATTERNS = {
    "assign": (ASSIGNMENT, lambda match: F.char_length(F.regexp_extract(match, ASSIGNMENT, 2)) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda match: F.char_length(match) >= 18),
    "hex": (r"[0-9a-f]{16,}+", None),
}
#: Texts without this have no match of the pattern.
HINTS = {"assign": KEYWORDS, "access": "AKIA", "hex": "[0-9a-f]{16}"}
KINDS = (*PATTERNS, "random")

STRING = r"[A-Za-z0-9+/_=-]{16,}+"
WORD = r"[A-Za-z0-9+/_=-]{4,}+"
#: Characters as the models see them; every other one is the last state.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
STATES = len(ALPHABET) + 1
#: How many sightings of a character it takes to trust what followed it as much as the general shares.
BACK_OFF = 5
SPANS = "array<struct<start: int, kind: int, end: int>>"


def constant_array(values: list, kind: str) -> Column:
    """An array that Spark's optimiser folds to a constant."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")


def transitions(word: Column) -> Column:
    """The number of each pair of neighbouring characters of an ASCII word, in order."""
    states = constant_array([ALPHABET.find(chr(c)) % STATES for c in range(128)], "int")
    codes = F.transform(F.split(word, ""), lambda c: F.get(states, F.ascii(c)))
    return F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1),
                      lambda a, b: a * STATES + b)


def matches(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Spans (start, kind, end) of a pattern's matches, in code points."""
    both = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      lambda gap, match: F.struct(F.char_length(gap).alias("gap"), match.alias("match")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, match: string>>").alias("spans"))
    walked = F.aggregate(
        F.filter(both, lambda x: x.match.isNotNull()), empty,
        lambda done, x: F.struct((done.at + x.gap + F.char_length(x.match)).alias("at"), F.concat(
            done.spans, F.array(F.struct((done.at + x.gap).alias("start"), x.match.alias("match")))).alias("spans")),
        lambda done: done.spans)
    if keep:
        walked = F.filter(walked, lambda s: keep(s.match))
    return F.transform(walked, lambda s: F.struct(
        s.start.alias("start"), F.lit(kind).alias("kind"), (s.start + F.char_length(s.match)).alias("end")))


def pattern_spans(text: Column) -> Column:
    none = F.array().cast(SPANS)
    return F.array_sort(F.concat(*(
        F.when(text.rlike(HINTS[name]), matches(text, pattern, KINDS.index(name), keep)).otherwise(none)
        for name, (pattern, keep) in PATTERNS.items())))


@dataclass
class RandomnessModel:
    """Log-likelihood ratio, random against ordinary, of every pair of neighbouring characters."""

    ratios: list[float]

    def mean_ratio(self, word: Column) -> Column:
        ratios = constant_array(self.ratios, "double")
        pairs = transitions(word)
        return F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + F.get(ratios, pair)) / F.size(pairs)


def train(docs: DataFrame, sample: int = 20_000) -> RandomnessModel:
    """Learn both character models from about ``sample`` documents, chosen by a hash of their text.

    Each different string counts once, however often it is copied. Half of the probability
    of a random string is spread evenly, so that alphabets without a sample count as well.
    """
    total = max(1, docs.count())
    part = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(min(1.0, sample / total) * (1 << 30)))
    secret = F.concat(*(F.transform(F.regexp_extract_all("text", F.lit(p), F.lit(0)), lambda m: F.regexp_extract(m, r"[A-Za-z0-9+/_=-]+$", 0))
                        for p in (ASSIGNMENT, PATTERNS["access"][0], PATTERNS["hex"][0])))
    words = part.where("text is not null").select(
        F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"), F.filter(secret, lambda s: F.char_length(s) >= 12).alias("secrets"))
    labelled = words.select(F.explode(F.concat(
        F.transform("secrets", lambda w: F.struct(w.alias("word"), F.lit(True).alias("random"))),
        F.transform(F.array_except("words", "secrets"), lambda w: F.struct(w.alias("word"), F.lit(False).alias("random")))
    )).alias("w")).select("w.*").distinct()
    counts = labelled.select("random", F.explode(transitions(F.col("word"))).alias("pair")).groupBy("random", "pair").count()
    seen = {(r["random"], r["pair"]): r["count"] for r in counts.collect()}  # at most two for each pair of states

    def probabilities(random: bool) -> list[float]:
        """Of each second character given the first. A rare first character leaves it to the second one's own share."""
        pairs = [[seen.get((random, a * STATES + b), 0) for b in range(STATES)] for a in range(STATES)]
        shares = [sum(column) + 0.5 for column in zip(*pairs)]
        total = sum(shares)
        return [(n + BACK_OFF * share / total) / (sum(row) + BACK_OFF) for row in pairs for n, share in zip(row, shares)]

    return RandomnessModel([round(math.log((r + 1 / STATES) / 2 / o), 4)
                            for r, o in zip(probabilities(True), probabilities(False))])


def find_secrets(docs: DataFrame, model: RandomnessModel, least: float = 1.0) -> DataFrame:
    """``docs`` with the array column ``secrets`` of spans (start, kind, end), kind being a place in ``KINDS``.

    Spans are ordered by start, then kind, and count code points; the end is exclusive. A
    random string is left out only if pattern matches cover all of it, so spans may overlap.
    A null or empty text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    random = matches(text, STRING, KINDS.index("random"), lambda match: model.mean_ratio(match) > least)
    found = docs.withColumn("_known", pattern_spans(text)).withColumn(
        "_random", F.when(text.rlike(STRING), random).otherwise(F.array().cast(SPANS)))
    # How far the known spans, which are in order, cover a random one without a gap.
    fresh = F.filter("_random", lambda r: F.aggregate("_known", r.start, lambda covered, k: F.when(
        k.start <= covered, F.greatest(covered, k.end)).otherwise(covered)) < r.end)
    return found.withColumn("secrets", F.array_sort(F.concat("_known", fresh))).drop("_known", "_random")


def redacted(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans get one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(
        spans, start,
        lambda done, s: F.when(s.start >= done.at, F.struct(s.end.alias("at"), F.concat(
            done.out, F.substring(text, done.at + 1, s.start - done.at), F.lit(mask)).alias("out")))
        .otherwise(F.struct(F.greatest(done.at, s.end).alias("at"), done.out.alias("out"))),
        lambda done: F.concat(done.out, F.substring(text, done.at + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.end)), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    found = find_secrets(docs, train(docs))
    spans = F.col("secrets")

    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s.kind == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    known = F.filter(spans, lambda s: s.kind < len(PATTERNS))
    return found.select("doc_id", *map(number, PATTERNS), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(spans).alias("spans"))
