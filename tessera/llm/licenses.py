"""Licence notices in documents, by the Dice coefficient of word bigrams.

Texts are normalised to lower-case words of letters and digits. Where bigrams of a licence
text stand close together, the passage from the first to the last of them is compared with it.
A passage is a match if the Dice coefficient of the two sets of bigrams reaches a limit. Where
it is not equal to the licence text, windows of about that text's length are compared as well, so
that a notice is found beside a second one or beside words that also occur in it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrow_text import Slice, slices, window_hashes
from tessera.llm.license_texts import LICENSE_TEXTS
from tessera.sources.tables import read_table

#: Words without a bigram of the licence that a passage may run on for.
GAP = 8
#: Different lengths of the windows that are compared with a licence text.
WINDOW_LENGTHS = 17
#: Bytes as normalised: letters in lower case, all other ASCII but digits as a space.
NORMAL = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
MATCHES = "array<struct<license: string, dice: double, first_word: bigint, last_word: bigint>>"


def bigrams(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every bigram, its text, and its place among the normalised words of that text."""
    part = Slice(NORMAL[part.data], part.offsets)
    text = part.word_text
    hashes, first = window_hashes(part.word_hashes(), text, 2)
    return hashes, text[first], first - np.searchsorted(text, np.arange(len(part)))[text[first]]


def best_window(hashes: np.ndarray, known: np.ndarray, words: int, distinct: int, most: float) -> tuple[float, int, int]:
    """Highest Dice coefficient of a window of ``hashes``, and its bounds.

    ``known`` marks the bigrams of the licence text, which has ``words`` bigrams, ``distinct``
    of them different. Windows of several lengths are compared at every start; the best one is
    then fitted at both ends.
    """
    n = len(hashes)
    order = np.argsort(hashes, kind="stable")
    again = hashes[order][1:] == hashes[order][:-1]
    before, after = np.full(n, -1), np.full(n, n)
    before[order[1:][again]], after[order[:-1][again]] = order[:-1][again], order[1:][again]
    places = np.arange(n)

    def in_windows(length: int, which: np.ndarray) -> np.ndarray:
        """Different bigrams of those in ``which`` in the window from every start."""
        first = np.maximum(before, places - length)[which] + 1
        return np.cumsum(np.bincount(first, minlength=n)[:n]) - np.append(0, np.cumsum(which))[:n]

    def dice(common: np.ndarray, size: np.ndarray) -> np.ndarray:
        return 2 * common / (size + distinct)

    best, start = 0.0, 0
    everything = np.ones(n, bool)
    for length in np.unique(np.linspace(max(1, words / most), words * most, WINDOW_LENGTHS).astype(int)):
        scores = dice(in_windows(length, known), in_windows(length, everything))
        if scores.max() > best:
            best, start = float(scores.max()), int(scores.argmax())
    fresh = before[start:] < start
    scores = dice(np.cumsum(fresh & known[start:]), np.cumsum(fresh))
    end = start + int(scores.argmax()) + 1
    fresh = after[:end][::-1] >= end
    scores = dice(np.cumsum(fresh & known[:end][::-1]), np.cumsum(fresh))
    return float(scores.max()), end - int(scores.argmax()) - 1, end


class LicenseScanner:
    def __init__(self, licenses: Sequence[tuple[str, str]], least: float):
        self.least = least
        self.templates = []
        for name, text in licenses:
            every = bigrams(next(slices(pa.array([text]))))[0]
            if not len(every):
                raise ValueError(f"the text of {name} needs two words")
            self.templates.append((name, np.unique(every), len(every)))
        self.known = np.unique(np.concatenate([t for _, t, _ in self.templates])) if licenses else np.zeros(0, np.uint64)
        self.members = [np.isin(self.known, t) for _, t, _ in self.templates]

    def scan(self, part: Slice) -> list[list[dict]]:
        """Matches of every text, the best first where several cover the same words."""
        hashes, text, place = bigrams(part)
        found: list[list[dict]] = [[] for _ in range(len(part))]
        if not len(self.known):
            return found
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        hits = np.flatnonzero(self.known[at] == hashes)
        # Dice reaches the limit only if the sizes differ by less than this factor.
        most = (2 - self.least) / self.least
        kinds = at[hits]
        for (name, template, words), member in zip(self.templates, self.members):
            own = hits[member[kinds]]
            if len(own) < len(template) / most:
                continue
            cuts = np.flatnonzero((np.diff(own) > GAP) | (np.diff(text[own]) != 0)) + 1
            firsts, lasts = np.r_[0, cuts], np.r_[cuts - 1, len(own) - 1]
            enough = lasts - firsts + 1 >= len(template) / most
            parts = list(zip(own[firsts[enough]], own[lasts[enough]] + 1))
            while parts:
                start, end = parts.pop()
                passage = hashes[start:end]
                known = member[at[start:end]] & (self.known[at[start:end]] == passage)
                common = len(np.unique(passage[known]))
                if common < len(template) / most:
                    continue
                dice, first, last = 2 * common / (len(np.unique(passage)) + len(template)), 0, len(passage)
                if dice < 1:
                    dice, first, last = max((dice, first, last), best_window(passage, known, words, len(template), most))
                if dice >= self.least:
                    found[text[start]].append({"license": name, "dice": dice, "first_word": int(place[start + first]),
                                               "last_word": int(place[start + last - 1]) + 1})
                    parts += [(start, start + first), (start + last, end)]
        return [self.best(matches) if len(matches) > 1 else matches for matches in found]

    @staticmethod
    def best(matches: list[dict]) -> list[dict]:
        """Matches that share no word with a better one, in text order; of equal ones the longest counts as better."""
        taken: list[dict] = []
        covered: set[int] = set()
        for m in sorted(matches, key=lambda m: (-m["dice"], m["first_word"] - m["last_word"], m["first_word"], m["license"])):
            words = range(m["first_word"], m["last_word"] + 1)
            if covered.isdisjoint(words):
                covered.update(words)
                taken.append(m)
        return sorted(taken, key=lambda m: m["first_word"])


def scan_licenses(docs: DataFrame, licenses: Sequence[tuple[str, str]] = LICENSE_TEXTS, least: float = 0.8) -> DataFrame:
    """``docs`` with the array column ``licenses``: name, Dice coefficient, first and last word of every match.

    Words are counted from 0 in the normalised text. A null or empty text has no match.
    """
    shared = docs.sparkSession.sparkContext.broadcast(LicenseScanner(licenses, least))
    kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()), ("first_word", pa.int64()),
                               ("last_word", pa.int64())]))

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([matches for part in slices(texts) for matches in shared.value.scan(part)], kind)

    return docs.withColumn("licenses", F.arrow_udf(scan, MATCHES)("text"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    return scan_licenses(docs).select("doc_id", F.size("licenses").cast("bigint").alias("n_licenses"), "licenses")
