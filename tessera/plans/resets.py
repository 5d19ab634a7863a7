"""Jobs that start a result table afresh before a run and report what it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.schemas import COUNT_TABLE, SENTIMENT_TABLE
from tessera.session import run_folder
from tessera.sources import stored_tables
from tessera.sources.tables import table_path


def start_afresh(spark: SparkSession, old: str, new: str, schema: T.StructType) -> DataFrame:
    """Create an empty table at ``new`` to take the place of the one at ``old``, whose files are left alone.

    One row: ``removed``, the number of rows of the old table, 0 if there is none.
    """
    removed = stored_tables.read(spark, old, schema).count()
    stored_tables.create(spark, new, schema)
    return spark.createDataFrame([(removed,)], "removed bigint")


def count_table_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Start the count table afresh."""
    return start_afresh(spark, table_path(folder, "frame_counts"), f"{run_folder(spark, 'frame-counts')}/table", COUNT_TABLE)


def sentiment_table_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Start the table of review sentiment afresh."""
    return start_afresh(spark, table_path(folder, "sentiment_results"), f"{run_folder(spark, 'sentiment')}/table",
                        SENTIMENT_TABLE)


FRAME_COUNT_ROWS_SQL = "SELECT count(*)::BIGINT AS removed FROM frame_counts"

SENTIMENT_ROWS_SQL = "SELECT count(*)::BIGINT AS removed FROM sentiment_results"
