"""Declared schemas of the messages and result tables."""

from pyspark.sql import types as T

# The count table written by the frame consumer.
COUNT_TABLE = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("frame_number", T.IntegerType()),
    T.StructField("capture_time", T.TimestampType()),
    T.StructField("car_count", T.IntegerType()),
    T.StructField("bus_count", T.IntegerType()),
    T.StructField("truck_count", T.IntegerType()),
    T.StructField("motorbike_count", T.IntegerType()),
    T.StructField("total_vehicles", T.IntegerType()),
    T.StructField("processed_at", T.TimestampType()),
])
COUNT_COLUMNS = [f.name for f in COUNT_TABLE.fields]

# The sentiment result table written by the review consumer.
SENTIMENT_TABLE = T.StructType(
    [T.StructField("text", T.StringType())]
    + [T.StructField(a, T.StringType()) for a in
       ["price", "shipping", "outlook", "quality", "size", "shop_service", "general", "others"]]
)

# A raw topic record, as a Kafka source or a replayed topic table delivers it.
TOPIC_RECORD = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

METRIC = T.StructType([
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
])
METRICS_SUMMARY = T.MapType(T.StringType(), METRIC)
