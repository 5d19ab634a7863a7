"""Result tables in a relational database, through Spark's JDBC source and sink.

Reads are split over executors by a numeric column; appends are written by the
executors in batches; a reset truncates the table in place and keeps its schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
         partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
         partitions: int = 8) -> DataFrame:
    """Read ``table`` (or a ``(SELECT …) q`` subquery); with ``partition_column`` the read
    is split into ``partitions`` ranges between ``lower`` and ``upper``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()


def append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
           column_types: str | None = None, batch_rows: int = 10_000) -> None:
    """Append ``df`` from the executors in batches, creating the table if it is missing."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_rows))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def reset(spark: SparkSession, df_schema, url: str, table: str, properties: dict[str, str] | None = None) -> int:
    """Empty ``table`` keeping its definition and return how many rows it held.

    A table whose rows cannot be counted is left alone, and the error is raised.
    """
    removed = read(spark, url, f"(SELECT COUNT(*) AS n FROM {table}) q", properties).first()[0]
    writer = (spark.createDataFrame([], df_schema).write.format("jdbc").option("url", url)
              .option("dbtable", table).option("truncate", "true"))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()
    return int(removed)
