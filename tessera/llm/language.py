"""Language identification by the nearest of several centroids per language.

A text is a unit vector of TF-IDF weights over hashed n-grams of one to three letters, lower
case, with word edges as a letter of their own. Each language has several centroids, found by
clustering a sample of its labelled texts by cosine, so that a language written in several
styles is not blurred into one mean. A text takes the language of the centroid with the
highest cosine. It is rejected when that cosine is lower than any labelled text of its length
had, less a margin.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow_text import Slice, mix, slices
from tessera.sources.tables import read_table

UNKNOWN = "und"
FEATURE_BITS = 12
#: Texts compared with the centroids at a time, and texts counted at a time, which takes several times their vectors' memory.
MOST_TEXTS = 512
COUNTED_TEXTS = 128
LONGEST_GRAM = 3
CENTROIDS = 4
MARGIN = 0.6


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For every code point the lower-cased letter, or 0 if it is no letter."""
    lower = (ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(0x110000)))
    return np.fromiter(lower, np.uint32, 0x110000)


def letters(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts, each run of other characters as one 0, every text between two zeros; and their texts."""
    points = np.frombuffer(part.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = (part.data & 0xC0) != 0x80
    counts = np.concatenate([[0], np.cumsum(begins)])[part.offsets]
    codes = np.insert(letter_codes()[points], counts[:-1], 0)
    text = np.repeat(np.arange(len(part)), np.diff(counts) + 1)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 0) | (codes[:-1] != 0) | (text[1:] != text[:-1])
    return codes[keep], text[keep]


def gram_counts(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """(texts, features) n-gram counts, and the number of letters of each text."""
    codes, text = letters(part)
    size = 1 << FEATURE_BITS
    counts = np.zeros(len(part) * size, np.float32)
    hashed = np.zeros(len(codes), np.uint32)
    for n in range(1, LONGEST_GRAM + 1):
        last = codes[n - 1 :]
        hashed = (hashed[: len(last)] ^ last) * np.uint32(0x9E3779B1) + np.uint32(n)
        bucket = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(32 - FEATURE_BITS)
        same = text[: len(last)] == text[n - 1 :]
        if n == 1:
            same &= codes != 0
        counts += np.bincount(text[: len(last)][same] * size + bucket[same], minlength=len(counts))
    return counts.reshape(len(part), size), np.bincount(text[codes != 0], minlength=len(part))


def unit_vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    """Feature weights, centroids (one row each) with their languages, and the lowest cosine of
    labelled texts by the power of two of their length."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray
    lowest: np.ndarray

    def predict(self, part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, cosine and acceptance of every text."""
        if not len(self.languages):
            return np.full(len(part), UNKNOWN), np.zeros(len(part)), np.zeros(len(part), bool)
        vectors = np.empty((len(part), len(self.weights)), self.weights.dtype)
        length = np.empty(len(part), np.int64)
        for at in range(0, len(part), COUNTED_TEXTS):
            some = slice(at, at + COUNTED_TEXTS)
            counts, length[some] = gram_counts(part[some])
            vectors[some] = unit_vectors(counts, self.weights)
        cosines = vectors @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(part)), best], 0, 1).astype(float)
        some = length > 0
        accepted = some & (score >= MARGIN * self.lowest[length_class(length)])
        return np.where(some, self.languages[best], UNKNOWN), np.where(some, score, 0.0), accepted


def length_class(letters: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(letters + 1).astype(int), 31)


def clustered(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of ``vectors`` by cosine; the first ones are those farthest from each other."""
    centroids = vectors.mean(axis=0, keepdims=True)
    for _ in range(min(k, len(vectors)) - 1):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        means = [vectors[nearest == j].mean(axis=0) for j in np.unique(nearest)]
        centroids = np.array([m / max(np.linalg.norm(m), 1e-9) for m in means])
    return centroids


def fit(counts: np.ndarray, length: np.ndarray, languages: np.ndarray, k: int = CENTROIDS) -> LanguageModel:
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    vectors = unit_vectors(counts, weights)
    names = np.unique(languages)
    groups = [clustered(vectors[languages == name], k) for name in names]
    centroids = np.vstack(groups).astype(np.float32)
    cosine = (vectors @ centroids.T).max(axis=1)
    lowest = np.ones(32)
    np.minimum.at(lowest, length_class(length), cosine)
    # A shorter text is never held to more than a longer one.
    lowest = np.minimum.accumulate(np.where(lowest == 1, np.inf, lowest)[::-1])[::-1]
    lowest = np.where(np.isinf(lowest), cosine.min(), lowest)
    return LanguageModel(weights, centroids, np.repeat(names, [len(g) for g in groups]), lowest)


def gram_rows(texts: pa.Array) -> pa.Array:
    """N-gram counts and number of letters of every text, as packed half-precision numbers."""
    rows = []
    for part in slices(texts, max_texts=COUNTED_TEXTS):
        counts, length = gram_counts(part)
        rows += [{"counts": c.tobytes(), "letters": int(n)} for c, n in zip(np.minimum(counts, 6e4).astype(np.float16), length)]
    return pa.array(rows, pa.struct([("counts", pa.binary()), ("letters", pa.int64())]))


def train(labelled: DataFrame, sample: int = 3000, k: int = CENTROIDS) -> LanguageModel:
    """Fit on about ``sample`` labelled texts (doc_id, text, lang), the same number for each language.

    Rows without text or lang are left out. The sample depends on doc_id only, and its size
    not on that of the table. Without any labelled text the model knows no language and calls
    every text ``und``.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    nothing = LanguageModel(np.ones(1 << FEATURE_BITS), np.zeros((0, 1 << FEATURE_BITS)), np.zeros(0, str), np.ones(32))
    if not sizes:
        return nothing
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    wanted = F.create_map(*(x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(sample / len(sizes) / n))))
    # Not declared deterministic, or Spark would count once to filter and once more to keep the counts.
    grams = F.arrow_udf(gram_rows, "counts binary, letters bigint").asNondeterministic()
    rows = (labelled.where(place < wanted[F.col("lang")]).select("lang", "doc_id", grams("text").alias("g"))
            .where("g.letters > 0").collect())
    rows.sort(key=lambda r: (str(r["doc_id"]), r["g"]["letters"]))
    if not rows:
        return nothing
    counts = np.array([np.frombuffer(r["g"]["counts"], np.float16) for r in rows], np.float32)
    return fit(counts, np.array([r["g"]["letters"] for r in rows]), np.array([r["lang"] for r in rows]), k)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with a struct column ``language``: lang, score (cosine) and accepted.

    A text that is null or has no letter is ``und`` and not accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(part) for part in slices(texts, max_texts=MOST_TEXTS)]
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_()))],
            ["lang", "score", "accepted"])

    # Not declared deterministic, or Spark would predict once to filter and once more to keep the language.
    found = F.arrow_udf(predict, "lang string, score double, accepted boolean").asNondeterministic()
    return docs.withColumn("language", found("text"))


def held_out() -> F.Column:
    """A third of the documents, chosen by a checksum of doc_id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learnt from the documents that are not held out."""
    docs = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    model = train(docs.where(~held_out()))
    return identify(docs.drop("lang"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.accepted").alias("accepted"))
