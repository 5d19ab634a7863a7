from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, or from (doc_id, text) pairs."""
    def make(texts, source="a"):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in rows], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up prose of a number of words, the same for the same seed."""
    def write(words: int, seed: int = 0) -> str:
        rng = random.Random(seed)
        parts = ["ka", "lo", "mi", "ter", "son", "ve", "ri", "dan", "pu", "sel"]
        return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))

    return write


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """Null, empty, blank, very long, repeated and tied rows, with extra columns named like internal ones."""
    long = prose(30_000, 1)
    texts = [None, "", " \n\t ", "one", "word " * 40, prose(60, 2), prose(60, 2), prose(60, 3) + "\n\n" + prose(9, 4), long,
             "漢字とかな 😀 é   x", "\n".join(["same line here"] * 30), "!!! ??? 123"]
    rows = [(i, t, None if i % 3 else "en", None if i == 5 else "src", None) for i, t in enumerate(texts)]
    rows += [rows[5], rows[7], rows[7], (None, prose(60, 2), "en", "src", 1), (None, None, None, None, None)]
    clash = ["quality", "language", "secrets", "key", "size", "first", "member", "rows", "runs", "licenses", "document"]
    schema = DOCUMENTS + "".join(f", {c} string" for c in clash)
    return spark.createDataFrame([r + ("x",) * len(clash) for r in rows], schema)
