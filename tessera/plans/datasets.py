"""Training-data jobs over the labelled reviews and their encoder vectors."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.constants import ASPECTS, SEED, TRAIN_SAMPLE_RATE
from tessera.operators import datasets as ds
from tessera.session import run_folder, written
from tessera.sources import files
from tessera.sources.tables import read_table

PREPARED = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("split", T.StringType()), T.StructField("text", T.StringType()),
    *(T.StructField(a, T.IntegerType()) for a in ASPECTS),
])


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labelled_reviews", "row_id", "split", "review", *ASPECTS)


def review_text_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled reviews with usable text, stripped of surrounding white space."""
    return ds.cleaned_reviews(labelled(spark, folder))


def label_normalise(spark: SparkSession, folder: str) -> DataFrame:
    """Class ids of every labelled row's eight raw label tokens."""
    return ds.normalise_labels(labelled(spark, folder))


def training_sample(spark: SparkSession, folder: str, rate: float = TRAIN_SAMPLE_RATE, seed: int = SEED) -> DataFrame:
    """Row ids of the exact training sample."""
    rows = ds.with_validity(labelled(spark, folder))
    valid_train = rows.where(F.col("valid") & (F.col("split") == "train")).select("row_id")
    return ds.training_sample(valid_train, rate, seed)


def training_data_prepare(spark: SparkSession, folder: str, rate: float = TRAIN_SAMPLE_RATE,
                          seed: int = SEED, out: str | None = None) -> DataFrame:
    """Write the prepared dataset below ``out`` and return it: valid validation rows and the sampled training rows.

    By default a new folder is used. See :func:`write_prepared` for what is written.
    """
    paths = write_prepared(spark, folder, out or run_folder(spark, "prepared"), rate, seed)
    return spark.read.schema(PREPARED).json([paths["val"], paths["train"]])


def prepared_dataset_load(spark: SparkSession, folder: str) -> DataFrame:
    """The samples of a dataset prepared from the labelled reviews, as a trainer reads them from its files."""
    return load_prepared(spark, write_prepared(spark, folder, run_folder(spark, "prepared")))


def load_prepared(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """All samples of the train and validation files in ``paths``, each with its ``split``."""
    train, val = (files.read_samples(spark, paths[split]).select(F.lit(split).alias("split"), "*") for split in ("train", "val"))
    return train.unionByName(val)


def latest_prepared(spark: SparkSession, out: str) -> dict[str, str]:
    """The paths of the newest dataset below ``out`` that was written to its end."""
    version = spark.read.json(f"{out}/metadata").agg(F.max("version")).first()[0]
    return _paths(out, version)


def _paths(out: str, version: int) -> dict[str, str]:
    return {name: f"{out.rstrip('/')}/{name}/version={version}" for name in ("train", "val", "rejected", "metadata")}


def training_data_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows left out of the prepared dataset, with the reason."""
    return ds.quarantine(labelled(spark, folder))


def dataset_summary(spark: SparkSession, folder: str, rate: float = TRAIN_SAMPLE_RATE, seed: int = SEED) -> DataFrame:
    """Counts of the prepared dataset per split and the aspect list."""
    return ds.summary(labelled(spark, folder), rate, seed)


def training_examples(spark: SparkSession, folder: str, rate: float = TRAIN_SAMPLE_RATE, seed: int = SEED) -> DataFrame:
    """Model-ready rows: prepared samples with their encoder vectors."""
    prepared = ds.prepare(labelled(spark, folder), rate, seed)
    return ds.examples(prepared, read_table(spark, folder, "review_vectors", "row_id", "vec"))


def write_prepared(spark: SparkSession, folder: str, out: str, rate: float = TRAIN_SAMPLE_RATE,
                   seed: int = SEED) -> dict[str, str]:
    """Write the train and validation sets, the rejected rows and the metadata below ``out`` as JSON, one object a line.

    Each run writes a new version and returns its paths. The metadata comes last: with it the version
    takes the place of the one before (see :func:`latest_prepared`), for all four outputs at once. An
    empty training sample is an error, as a trainer could not learn from it.
    """
    rows = written(ds.with_validity(labelled(spark, folder)), "judged-reviews")
    prepared = written(ds.prepare(rows, rate, seed), "samples")
    if prepared.where("split = 'train'").isEmpty():
        raise ValueError("the sampled training set is empty")
    paths = _paths(out, time.time_ns())
    for name, df in {"train": prepared.where("split = 'train'"), "val": prepared.where("split = 'val'"),
                     "rejected": ds.quarantine(rows), "metadata": ds.summary(rows, rate, seed)}.items():
        df.write.json(paths[name])
    return paths


# --------------------------------------------------------------------------- SQL statements
# What the jobs above return, written as SQL over the tables (one view per table name);
# the test suite runs them with DuckDB and compares.

_ASPECTS = ["price", "shipping", "outlook", "quality", "size", "shop_service", "general", "others"]
_WS = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
       "\\x{202F}\\x{205F}\\x{3000}]")
_MISSING = "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'"


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def _class(col: str) -> str:
    num = f"TRY_CAST({_strip(col)} AS DECIMAL(38,18))"
    return (f"CASE WHEN {num} IS NULL THEN NULL WHEN trunc({num}) = -1 THEN 0 WHEN trunc({num}) = 0 THEN 1 "
            f"WHEN trunc({num}) IN (1, 2) THEN 2 ELSE 1 END")


_TEXT = (f"CASE WHEN review IS NULL OR review IN ({_MISSING}) OR length({_strip('review')}) = 0 THEN NULL "
         f"ELSE {_strip('review')} END")
_ROWS = ("rows AS (SELECT row_id, split, " + ", ".join(f"{a} AS raw_{a}" for a in _ASPECTS) + f", {_TEXT} AS text, "
         + ", ".join(f"({_class(a)})::INT AS {a}" for a in _ASPECTS) + " FROM labelled_reviews), "
         "checked AS (SELECT *, text IS NOT NULL AND " + " AND ".join(f"{a} IS NOT NULL" for a in _ASPECTS)
         + " AS valid FROM rows)")
_SAMPLED = (_ROWS + ", candidates AS (SELECT * FROM checked WHERE valid AND split = 'train'), "
            "sampled AS (SELECT * FROM candidates QUALIFY row_number() OVER (ORDER BY md5('42:' || row_id), row_id) "
            "<= (SELECT floor(count(*) * 0.1) FROM candidates))")

STRIPPED_REVIEW_TEXT_SQL = f"WITH {_ROWS} SELECT row_id, split, text FROM checked WHERE text IS NOT NULL"

LABEL_CLASS_IDS_SQL = "SELECT row_id, " + ", ".join(f"({_class(a)})::INT AS {a}" for a in _ASPECTS) + \
    " FROM labelled_reviews"

TRAINING_SAMPLE_ROW_IDS_SQL = f"WITH {_SAMPLED} SELECT row_id FROM sampled"

PREPARED_DATASET_SQL = (f"WITH {_SAMPLED} SELECT row_id, split, text, {', '.join(_ASPECTS)} FROM sampled "
                        f"UNION ALL SELECT row_id, split, text, {', '.join(_ASPECTS)} FROM checked "
                        "WHERE valid AND split = 'val'")

LEFT_OUT_ROWS_SQL = (f"WITH {_ROWS} SELECT row_id, split, "
                     "CASE WHEN text IS NULL THEN 'empty_text' ELSE 'bad_label' END AS reason, "
                     "CASE WHEN text IS NULL THEN NULL ELSE coalesce("
                     + ", ".join(f"CASE WHEN {a} IS NULL THEN '{a}' END" for a in _ASPECTS) + ") END AS aspect, "
                     "CASE WHEN text IS NULL THEN NULL "
                     + " ".join(f"WHEN {a} IS NULL THEN raw_{a}" for a in _ASPECTS)
                     + " END AS raw FROM checked WHERE NOT valid")

PREPARED_DATASET_COUNTS_SQL = (
    f"WITH {_ROWS} SELECT count(*) FILTER (WHERE split = 'train')::BIGINT AS train_loaded, "
    "count(*) FILTER (WHERE split = 'train' AND valid)::BIGINT AS train_valid, "
    "count(*) FILTER (WHERE split = 'val')::BIGINT AS val_loaded, "
    "count(*) FILTER (WHERE split = 'val' AND valid)::BIGINT AS val_valid, "
    "floor(count(*) FILTER (WHERE split = 'train' AND valid) * 0.1)::BIGINT AS train_samples, "
    "count(*) FILTER (WHERE split = 'val' AND valid)::BIGINT AS val_samples, "
    "(floor(count(*) FILTER (WHERE split = 'train' AND valid) * 0.1) "
    "+ count(*) FILTER (WHERE split = 'val' AND valid))::BIGINT AS total_samples, "
    "['price', 'shipping', 'outlook', 'quality', 'size', 'shop_service', 'general', 'others'] AS aspects "
    "FROM checked")

PREPARED_EXAMPLES_WITH_VECTORS_SQL = (
    f"SELECT p.row_id, p.split, v.vec AS features, "
    f"CAST([{', '.join('p.' + a for a in _ASPECTS)}] AS INTEGER[]) AS labels "
    f"FROM ({PREPARED_DATASET_SQL}) p JOIN review_vectors v ON p.row_id = v.row_id WHERE len(v.vec) = 32"
)
