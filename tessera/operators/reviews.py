"""Review messages, text encoders and tokenisers.

A review message is UTF-8 JSON ``{"id": <0-based line>, "review": <text or null>}``.
Encoders turn text into the 32-number vector the sentiment heads read; the built-in one
is a feature-hashing encoder written with Spark functions, and any callable from a text
column to an ``array<double>`` column (or an Arrow UDF around a real network) can stand in.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.constants import MAX_TOKENS, MISSING_TOKENS, VECTOR_WIDTH
from tessera.functions.text import as_array, looks_like_object

Encoder = Callable[[Column], Column]
WORD = re.compile(r"[^\W_]+")


def published_text(text: Column) -> Column:
    """Review text as it is sent: null if it is blank or stands for a missing value."""
    return F.when((text != "") & ~text.isin(*MISSING_TOKENS), text)


def publishable_reviews(feed: DataFrame) -> DataFrame:
    """One message per feed line: ``id`` (line_no - 1), ``review`` and the JSON ``value``.

    Blank text and the missing-value tokens become a JSON null, never ``NaN``.
    """
    text_col = "text" if "text" in feed.columns else [c for c in feed.columns if c != "line_no"][0]
    text = F.col(text_col)
    out = feed.select((F.col("line_no") - 1).alias("id"), published_text(text).alias("review"))
    return out.withColumn("value", F.to_json(F.struct("id", "review"), {"ignoreNullFields": "false"}))


def decode_review_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """``id`` as text and the ``review`` text of each message; bad JSON gives nulls.

    A number id gives its digits, a string id is kept; a bare ``NaN`` review (written by
    some CSV producers for blank cells) is read as the text ``NaN``.
    """
    raw = F.col("value").cast("string")
    staged = messages.select(*keep, raw.alias("_raw"), F.from_json(
        as_array(raw), "array<struct<id: string, review: string>>", {"allowSingleQuotes": "false"}).alias("_p"))
    parsed = F.get("_p", F.lit(0))
    is_object = looks_like_object(F.col("_raw")) & (F.size("_p") == 1)
    review = F.when(is_object, parsed["review"])
    bare_nan = F.col("_raw").rlike('"review"\\s*:\\s*NaN\\s*[,}]') & (review == F.lit('"NaN"'))
    return staged.select(
        *keep, F.when(is_object, parsed["id"]).alias("id"),
        F.when(bare_nan, F.lit("NaN")).otherwise(review).alias("text"),
    )


def first_rows(feed: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` rows with the smallest ``line_no`` (a top-k, not a global sort)."""
    return feed.orderBy("line_no").limit(n)


# --------------------------------------------------------------------------- encoders


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), lambda w: F.length(w) > 0)


def hashing_encoder(width: int = VECTOR_WIDTH, seed: int = 42) -> Encoder:
    """A feature-hashing text encoder: signed word counts in ``width`` buckets, L2-normalised.

    It stands in for a learned encoder with the same output shape and, like one, runs
    as an Arrow UDF on the executors. Scoring is one too, so both share a Python worker.
    """

    def encode(texts: pa.Array) -> pa.Array:
        vectors = np.zeros((len(texts), width))
        for v, text in zip(vectors, texts):
            for w in WORD.findall(text.as_py().lower()):
                h = xxhash.xxh64_intdigest(w.encode("utf-8"), seed)
                v[h % width] += 1.0 if (h >> 8) & 1 == 0 else -1.0
            norm = float(np.sqrt((v * v).sum()))
            if norm > 0:
                v /= norm
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * np.int32(width), vectors.ravel())

    encode = F.arrow_udf(encode, "array<double>")
    return lambda text: encode(F.coalesce(text, F.lit("")))


# --------------------------------------------------------------------------- tokenisers

BOS, PAD, EOS = 0, 1, 2


def hashing_tokens(text: Column, max_len: int = MAX_TOKENS, vocab: int = 250_002) -> tuple[Column, Column]:
    """Word ids by hashing, wrapped in ``<s> … </s>``, cut and padded to ``max_len``.

    Returns ``(input_ids, attention_mask)``; padding uses id 1 and mask 0.
    """
    words = F.slice(_words(text), 1, max_len - 2)
    ids = F.transform(words, lambda w: (F.pmod(F.xxhash64(w), F.lit(vocab - 3)) + 3).cast("long"))
    body = F.concat(F.array(F.lit(BOS).cast("long")), ids, F.array(F.lit(EOS).cast("long")))
    pad = F.array_repeat(F.lit(PAD).cast("long"), F.lit(max_len) - F.size(body))
    input_ids = F.concat(body, pad)
    mask = F.concat(F.array_repeat(F.lit(1).cast("long"), F.size(body)),
                    F.array_repeat(F.lit(0).cast("long"), F.lit(max_len) - F.size(body)))
    return input_ids, mask


TOKENS = T.StructType([
    T.StructField("input_ids", T.ArrayType(T.LongType())),
    T.StructField("attention_mask", T.ArrayType(T.LongType())),
])


def tokenise_with(df: DataFrame, text_col: str, tokenizer_factory: Callable[[], object],
                  max_len: int = MAX_TOKENS) -> DataFrame:
    """Tokenise with a caller's tokenizer, loaded once per task, over Arrow batches.

    ``tokenizer_factory()`` must return an object with ``encode_batch(list[str])`` whose
    items have ``ids`` and ``special_tokens_mask`` (a Hugging Face ``tokenizers.Tokenizer`` does). Ids are cut
    to ``max_len``, where a closing special token stays the last one, and padded with ``PAD``.
    """

    @F.pandas_udf(TOKENS)
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tok = tokenizer_factory()
        for texts in batches:
            encoded = tok.encode_batch([t if isinstance(t, str) else "" for t in texts])
            ids, masks = [], []
            for e in encoded:
                end = e.ids[-1:] if len(e.ids) > max_len and e.special_tokens_mask[-1] else []
                row = e.ids[: max_len - len(end)] + end
                ids.append(row + [PAD] * (max_len - len(row)))
                masks.append([1] * len(row) + [0] * (max_len - len(row)))
            yield pd.DataFrame({"input_ids": ids, "attention_mask": masks})

    return df.withColumn("_tok", tokens(F.col(text_col))).select(
        *[c for c in df.columns], "_tok.input_ids", "_tok.attention_mask")


def id_reuse(messages: DataFrame) -> DataFrame:
    """Per review id: messages, exact redeliveries and how many different texts it names.

    Producer runs restart ids at 0, so one id can name many texts; a redelivery repeats
    the same bytes at a later offset. Payloads are compared through their SHA-256.
    """
    dec = decode_review_messages(messages.select("partition", "offset", "value"),
                                 keep=("partition", "offset", "value"))
    keyed = dec.where(F.col("id").isNotNull()).select(
        "id", "offset", F.sha2(F.col("value"), 256).alias("_digest"), F.sha2(F.col("text"), 256).alias("_text"))
    # Equal bytes have equal texts, so repeats are reduced before texts are told apart.
    payloads = keyed.groupBy("id", "_digest").agg(
        F.count("*").alias("_n"), F.first("_text").alias("_text"), F.min("offset").alias("_first"), F.max("offset").alias("_last"))
    return payloads.groupBy("id").agg(
        F.sum("_n").alias("messages"), (F.sum("_n") - F.count("*")).alias("redeliveries"),
        F.count_distinct("_text").alias("distinct_texts"), F.min("_first").alias("first_offset"),
        F.max("_last").alias("last_offset"),
    )
