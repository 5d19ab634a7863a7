"""Training data: cleaning, label normalisation, the exact training sample and examples.

Labelled reviews carry ``row_id``, ``split`` (train or val), ``review`` and one raw label
token per aspect. A row is valid when its text survives cleaning and every token maps
to a class id (0 NEG, 1 NEU, 2 POS).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.constants import ASPECTS, RAW_LABEL_TO_CLASS, DEFAULT_CLASS, SEED, TRAIN_SAMPLE_RATE, VECTOR_WIDTH
from tessera.functions.text import is_missing_token, strip_whitespace
from tessera.operators.sampling import take_first


def _drop_text(review: Column, stripped: Column) -> Column:
    return review.isNull() | is_missing_token(review, ("",)) | (F.length(stripped) == 0)


def clean_text(review: Column) -> Column:
    """Stripped review text, or null when missing, a missing-value token or blank."""
    stripped = strip_whitespace(review)
    return F.when(~_drop_text(review, stripped), stripped)


def label_number(token: Column) -> Column:
    """A raw label token read as a decimal after stripping white space (null if not one)."""
    return strip_whitespace(token).try_cast("decimal(38,18)")


def class_of_number(number: Column) -> Column:
    """Class id of a decimal label truncated toward zero: -1 gives 0 (NEG), 0 gives 1
    (NEU), 1 and 2 give 2 (POS), any other integer gives 1; null stays null."""
    whole = F.when(number >= 0, F.floor(number)).otherwise(F.ceil(number))
    expr = F.when(number.isNull(), F.lit(None).cast("int"))
    for raw, cls in RAW_LABEL_TO_CLASS.items():
        expr = expr.when(whole == F.lit(raw), F.lit(cls))
    return expr.otherwise(F.lit(DEFAULT_CLASS))


def label_class(token: Column) -> Column:
    """Class id of a raw label token; null when the token is not a decimal number."""
    return class_of_number(label_number(token))


def normalise_labels(labelled: DataFrame) -> DataFrame:
    """``row_id`` and the eight class ids (null for a bad token) of every labelled row.

    Tokens are parsed in one projection and mapped in the next, so each token is
    stripped and cast once per row.
    """
    numbers = labelled.select("row_id", *[label_number(F.col(a)).alias(a) for a in ASPECTS])
    return numbers.select("row_id", *[class_of_number(F.col(a)).alias(a) for a in ASPECTS])


def cleaned_reviews(labelled: DataFrame) -> DataFrame:
    """Rows whose text survives cleaning, with the stripped ``text``."""
    staged = labelled.select("row_id", "split", "review", strip_whitespace(F.col("review")).alias("_s"))
    return (
        staged.select("row_id", "split", F.when(~_drop_text(F.col("review"), F.col("_s")), F.col("_s")).alias("text"))
        .where(F.col("text").isNotNull())
    )


def with_validity(labelled: DataFrame) -> DataFrame:
    """Every labelled row with its cleaned text, class ids and a ``valid`` flag; rows that have the flag stay as they are."""
    if "valid" in labelled.columns:
        return labelled
    staged = labelled.select(
        "row_id", "split", "review", *[F.col(a).alias(f"raw_{a}") for a in ASPECTS],
        strip_whitespace(F.col("review")).alias("_s"),
        *[label_number(F.col(a)).alias(f"_n_{a}") for a in ASPECTS],
    )
    rows = staged.select(
        "row_id", "split", "review", *[f"raw_{a}" for a in ASPECTS],
        F.when(~_drop_text(F.col("review"), F.col("_s")), F.col("_s")).alias("text"),
        *[class_of_number(F.col(f"_n_{a}")).alias(a) for a in ASPECTS],
    )
    all_labels = F.lit(True)
    for a in ASPECTS:
        all_labels = all_labels & F.col(a).isNotNull()
    return rows.withColumn("valid", F.col("text").isNotNull() & all_labels)


def _sample_hash(seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("row_id").cast("string")))


def training_sample(valid_train: DataFrame, rate: float = TRAIN_SAMPLE_RATE, seed: int = SEED) -> DataFrame:
    """Exactly ``floor(n × rate)`` of the ``n`` candidate rows, repeatable for a seed.

    Candidates are ordered by the MD5 of ``"seed:row_id"`` and then ``row_id``; the first
    ones are taken. With ``rate >= 1`` every candidate is returned.
    """
    if rate >= 1:
        return valid_train
    keyed = valid_train.withColumn("_h", _sample_hash(seed))
    return take_first(keyed, lambda n: math.floor(n * rate), "_h", "row_id").drop("_h")


def prepare(labelled: DataFrame, rate: float = TRAIN_SAMPLE_RATE, seed: int = SEED,
            splits: tuple[str, ...] = ("train", "val")) -> DataFrame:
    """Valid validation rows and the sampled valid training rows, with class ids."""
    rows = with_validity(labelled).where("valid").select("row_id", "split", "text", *ASPECTS)
    parts = []
    if "train" in splits:
        parts.append(training_sample(rows.where(F.col("split") == "train"), rate, seed))
    if "val" in splits:
        parts.append(rows.where(F.col("split") == "val"))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def quarantine(labelled: DataFrame) -> DataFrame:
    """Rows left out of the prepared data: empty text, or the first aspect with a bad label."""
    rows = with_validity(labelled).where(~F.col("valid"))
    first_bad = F.coalesce(*[F.when(F.col(a).isNull(), F.lit(a)) for a in ASPECTS])
    raw_of_first = F.element_at(
        F.map_from_arrays(F.array(*[F.lit(a) for a in ASPECTS]), F.array(*[F.col(f"raw_{a}") for a in ASPECTS])),
        first_bad,
    )
    empty = F.col("text").isNull()
    return rows.select(
        "row_id", "split",
        F.when(empty, F.lit("empty_text")).otherwise(F.lit("bad_label")).alias("reason"),
        F.when(~empty, first_bad).alias("aspect"),
        F.when(~empty, raw_of_first).alias("raw"),
    )


def summary(labelled: DataFrame, rate: float = TRAIN_SAMPLE_RATE, seed: int = SEED) -> DataFrame:
    """Rows loaded, valid and sampled per split, final sizes and the aspect list."""
    rows = with_validity(labelled).select("row_id", "split", "valid")
    counts = rows.agg(
        F.count_if(F.col("split") == "train").alias("train_loaded"),
        F.count_if((F.col("split") == "train") & F.col("valid")).alias("train_valid"),
        F.count_if(F.col("split") == "val").alias("val_loaded"),
        F.count_if((F.col("split") == "val") & F.col("valid")).alias("val_valid"),
    )
    sampled = (F.col("train_valid") if rate >= 1
               else F.floor(F.col("train_valid").cast("double") * F.lit(float(rate)))).cast("long")
    return counts.select(
        "train_loaded", "train_valid", "val_loaded", "val_valid",
        sampled.alias("train_samples"),
        F.col("val_valid").alias("val_samples"),
        (sampled + F.col("val_valid")).cast("long").alias("total_samples"),
        F.array(*[F.lit(a) for a in ASPECTS]).alias("aspects"),
    )


def examples(prepared: DataFrame, vectors: DataFrame) -> DataFrame:
    """Prepared rows joined with their encoder vector: features and the eight class ids."""
    vecs = vectors.select("row_id", "vec").where(F.size("vec") == VECTOR_WIDTH)
    return prepared.join(vecs, "row_id").select(
        "row_id", "split", F.col("vec").alias("features"),
        F.array(*[F.col(a).cast("int") for a in ASPECTS]).alias("labels"),
    )
