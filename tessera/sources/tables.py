"""Table scans: one Parquet table per name below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``folder``; naming columns lets the scan prune the rest."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df
