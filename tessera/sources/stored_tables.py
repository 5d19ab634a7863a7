"""Tables that jobs write: Parquet files partitioned by the batch that wrote them.

Writing a batch again replaces what an earlier attempt at it left, so a replay after a failure
neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of the table at ``path``; none if it does not exist."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_batch(rows: DataFrame, path: str, **batch: int | str) -> None:
    """Write ``rows`` as the batch that the given partition columns name, in place of an earlier attempt at it."""
    named = rows.withColumns({column: F.lit(value) for column, value in batch.items()})
    named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*batch).parquet(path)


def create(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """A new table without rows."""
    spark.createDataFrame([], schema).coalesce(1).write.parquet(path)
