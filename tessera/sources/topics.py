"""Topic sources and sinks: Kafka when a broker is given, a replayed topic table otherwise.

Both deliver the same columns: ``partition``, ``offset``, ``topic``, ``broker_time`` and
``value`` (the message bytes), so every downstream operator is source-agnostic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.constants import MAX_FRAME_MESSAGE_BYTES
from tessera.schemas import TOPIC_RECORD
from tessera.session import run_folder

RECORD_COLUMNS = [f.name for f in TOPIC_RECORD.fields]


def kafka_stream(spark: SparkSession, servers: str, topic: str, max_offsets: int | None = None,
                 fail_on_data_loss: bool = True, **options: str) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset (a new checkpoint replays the topic)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        "partition", "offset", "topic", F.col("timestamp").alias("broker_time"), "value")


def table_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Replay a topic stored as Parquet files of topic records, file by file."""
    reader = spark.readStream.schema(TOPIC_RECORD)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # A stream source lists a folder or a glob; one file becomes a glob matching only it.
        name = p.getName()
        path = f"{p.getParent().toString()}/[{name[0]}]{name[1:]}"
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path).select(*RECORD_COLUMNS)


def capped_stream(spark: SparkSession, path: str, max_messages: int) -> DataFrame:
    """Replay a topic table with at most ``max_messages`` in each micro-batch.

    The topic is written again below the checkpoint folder, in files of that many successive messages, of
    which a micro-batch takes one.
    """
    folder = f"{run_folder(spark, 'topic')}/messages"
    order = ["partition", "offset"]
    spark.read.schema(TOPIC_RECORD).parquet(path).repartitionByRange(*order).sortWithinPartitions(*order).write.option(
        "maxRecordsPerFile", max_messages).parquet(folder)
    return table_stream(spark, folder, max_files=1)


def publish(df: DataFrame, topic: str, servers: str | None = None, path: str | None = None,
            max_request_bytes: int = MAX_FRAME_MESSAGE_BYTES, acks: str = "all", retries: int = 3) -> None:
    """Publish the ``value`` column as keyless UTF-8 messages.

    With ``servers``, writes to Kafka with acknowledgement from all replicas, retries and
    the given request size; otherwise appends the messages as JSON Lines below ``path``.
    """
    values = df.select(F.col("value").cast("string").alias("value"))
    if servers:
        (values.write.format("kafka")
         .option("kafka.bootstrap.servers", servers)
         .option("topic", topic)
         .option("kafka.acks", acks)
         .option("kafka.retries", str(retries))
         .option("kafka.max.request.size", str(max_request_bytes))
         .save())
    elif path:
        values.write.mode("append").text(path)
    else:
        raise ValueError("give Kafka servers or a path to publish to")
