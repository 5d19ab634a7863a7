"""Champion/challenger comparison, the promotion decision and its log.

Both models are scored on one snapshot of the validation set. The challenger replaces
the champion only if its pooled macro-F1 is strictly higher. The decision record is
appended to the decision log whether or not it promotes; that append is the commit. Decisions
are numbered, and one whose number is taken by then is refused.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.constants import ASPECTS
from tessera.functions.encoding import time_label
from tessera.schemas import METRICS_SUMMARY
from tessera.sources import stored_tables

DECISION = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("old_f1", T.DoubleType()),
    T.StructField("new_f1", T.DoubleType()),
    T.StructField("improvement", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("old_metrics_summary", METRICS_SUMMARY),
    T.StructField("new_metrics_summary", METRICS_SUMMARY),
    T.StructField("backup_path", T.StringType()),
])


def pairing(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Nine rows: champion and challenger F1 per aspect and overall, and the difference.

    A missing champion, or missing champion metrics, scores 0.0.
    """
    new_f1 = new.select("aspect", F.col("f1").alias("new_f1"))
    if old is None:
        both = new_f1.withColumn("old_f1", F.lit(0.0))
    else:
        both = new_f1.join(old.select("aspect", F.col("f1").alias("old_f1")), "aspect", "left") \
            .withColumn("old_f1", F.coalesce("old_f1", F.lit(0.0)))
    return both.select("aspect", "old_f1", "new_f1", (F.col("new_f1") - F.col("old_f1")).alias("improvement"))


def status(old_f1: Column, new_f1: Column) -> Column:
    """``UPDATED`` only when the new F1 is strictly higher; ties are ``SKIPPED_WORSE``."""
    return F.when(new_f1 > old_f1, F.lit("UPDATED")).otherwise(F.lit("SKIPPED_WORSE"))


def _summary(metrics: DataFrame | None) -> Column:
    if metrics is None:
        return F.create_map().cast(METRICS_SUMMARY)
    per_aspect = metrics.where(F.col("aspect").isin(*ASPECTS)).agg(
        F.map_from_entries(F.collect_list(F.struct(
            "aspect", F.struct(F.col("accuracy").alias("accuracy"), F.col("f1").alias("f1"))))).alias("m"))
    return per_aspect.scalar()


def decision(challenger: str, old: DataFrame | None, new: DataFrame, clock: Column | None = None,
             backup_path: str | None = None) -> DataFrame:
    """The one-row decision record for ``challenger`` from both models' metrics."""
    now = clock if clock is not None else F.current_timestamp()
    zone = new.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    overall = pairing(old, new).where(F.col("aspect") == "overall")
    st = status(F.col("old_f1"), F.col("new_f1"))
    return overall.select(
        time_label(now, zone).alias("timestamp"),
        F.lit(challenger).alias("model_version"),
        "old_f1", "new_f1", "improvement",
        st.alias("status"),
        _summary(old).alias("old_metrics_summary"),
        _summary(new).alias("new_metrics_summary"),
        F.when(st == "UPDATED", F.lit(backup_path)).cast("string").alias("backup_path"),
    )


def next_number(spark: SparkSession, log_root: str) -> int:
    """The number of the next decision. Take it before comparing models: it is gone if another decision comes first."""
    return read_log(spark, log_root).count()


def append_decision(record: DataFrame, log_root: str, number: int) -> None:
    """Append a decision under the number taken before it was made.

    If another decision has that number by now, the models compared may no longer be the
    right ones, and the append fails.
    """
    try:
        record.select(*DECISION.names).coalesce(1).write.parquet(f"{log_root}/number={number}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        raise RuntimeError("another decision was committed meanwhile; compare the models again") from error


def read_log(spark: SparkSession, log_root: str) -> DataFrame:
    return stored_tables.read(spark, log_root, DECISION)
