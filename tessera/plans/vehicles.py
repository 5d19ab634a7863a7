"""Vehicle-count jobs over a folder of tables.

Each job takes a session and the folder holding the tables (``cameras``, ``video_frames``,
``frame_boxes``, ``frame_messages``, ``frame_counts``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.constants import FRAME_STRIDE, FRAME_TOPIC
from tessera.functions.encoding import base64_text
from tessera.operators import frames as fr
from tessera.operators import tracks
from tessera.session import run_folder, written
from tessera.sources.tables import read_table
from tessera.sources.topics import publish


def _messages(spark: SparkSession, folder: str, *cols: str) -> DataFrame:
    return read_table(spark, folder, "frame_messages", *cols)


def frame_message_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every frame message decoded into its typed fields; bad JSON gives a row of nulls."""
    return fr.decode_frame_messages(_messages(spark, folder, "partition", "offset", "value"))


def frame_counts_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every frame message as a count-table row, keyed by (partition, offset)."""
    return fr.flatten_messages(_messages(spark, folder, "partition", "offset", "value"))


def frame_batch_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and vehicle sums of the whole topic taken as one batch."""
    return fr.batch_totals(fr.flatten_messages(_messages(spark, folder, "value"), keep=()))


def frame_batch_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The topic taken as one batch, one row per frame key, with the number removed."""
    return fr.dedup_batch(fr.flatten_messages(_messages(spark, folder, "partition", "offset", "value")))


def frame_message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot be stored as a usable count row, with the reason."""
    return fr.quarantine_messages(_messages(spark, folder, "partition", "offset", "broker_time", "value"))


def frame_key_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Frames delivered more than once: exact retries versus re-detections."""
    return fr.key_redeliveries(_messages(spark, folder, "broker_time", "value"))


def video_frame_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Readable frames of every listed video, up to its first failed read."""
    frames = read_table(spark, folder, "video_frames", "video_id", "frame_number", "pos_ms", "jpeg")
    return fr.readable_prefix(frames, read_table(spark, folder, "cameras", "video_id"))


def frame_stride_sample(spark: SparkSession, folder: str, every: int = FRAME_STRIDE) -> DataFrame:
    """Every fifth decoded frame under its original number, read or not."""
    frames = read_table(spark, folder, "video_frames", "video_id", "frame_number", "pos_ms", "decoded_at")
    return fr.stride_sample(frames, every)


def vehicle_box_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Detector boxes of the four vehicle classes, each once, with the class name."""
    return fr.vehicle_boxes(read_table(spark, folder, "frame_boxes"))


def per_frame_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class vehicle counts on every readable frame."""
    frames = read_table(spark, folder, "video_frames", "video_id", "frame_number", "jpeg")
    return fr.per_frame_class_counts(frames, read_table(spark, folder, "frame_boxes"))


def thumbnail_base64(spark: SparkSession, folder: str) -> DataFrame:
    """Base64 text of every readable frame's image bytes."""
    frames = read_table(spark, folder, "video_frames", "video_id", "frame_number", "jpeg")
    return frames.where(F.col("jpeg").isNotNull()).select(
        "video_id", "frame_number", base64_text(F.col("jpeg")).alias("frame_base64")
    )


def frame_message_encode(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON frame message of every readable frame (no stride)."""
    frames = read_table(spark, folder, "video_frames", "video_id", "frame_number", "jpeg")
    msgs = fr.build_frame_messages(frames.where(F.col("jpeg").isNotNull()), read_table(spark, folder, "frame_boxes"))
    return msgs.select("video_id", "frame_number", "value")


def published_frames(spark: SparkSession, folder: str, every: int = FRAME_STRIDE) -> DataFrame:
    """Frames a producer publishes: readable prefix of each listed video, stride applied."""
    frames = read_table(spark, folder, "video_frames", "video_id", "frame_number", "jpeg")
    return fr.readable_prefix(frames, read_table(spark, folder, "cameras", "video_id"), every)


def frame_publish(spark: SparkSession, folder: str, servers: str | None = None, path: str | None = None) -> DataFrame:
    """Publish one message per sampled readable frame to the frame topic, and return the messages.

    They go to Kafka if ``servers`` are given, otherwise to files below ``path`` or a new folder. All
    cameras share the topic and are told apart by ``video_id``; messages are keyless and may be up to 10 MB.
    """
    frames = published_frames(spark, folder)
    messages = written(fr.build_frame_messages(frames, read_table(spark, folder, "frame_boxes")), "frame-messages")
    publish(messages, FRAME_TOPIC, servers, path or f"{run_folder(spark, 'topic')}/{FRAME_TOPIC}")
    return messages


def video_vehicle_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-camera vehicle totals, end to end through the frame message.

    Published messages are decoded and flattened as the consumer does, repeated frame
    keys are kept once, and the counts are summed per camera. The messages carry no image, as
    none is needed here.
    """
    msgs = fr.build_frame_messages(published_frames(spark, folder), read_table(spark, folder, "frame_boxes"),
                                   thumbnail=F.lit(None).cast("binary")).select("value")
    flat = fr.flatten_messages(msgs, keep=())
    unique = flat.dropDuplicates(fr.FRAME_KEY)
    return unique.groupBy("video_id").agg(
        F.sum("total_vehicles").alias("total_vehicles"),
        F.sum("car_count").alias("car_count"),
        F.sum("bus_count").alias("bus_count"),
        F.sum("truck_count").alias("truck_count"),
        F.sum("motorbike_count").alias("motorbike_count"),
        F.count(F.lit(1)).alias("frames_processed"),
    )


def topic_vehicle_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-camera vehicle totals as the frame consumer sees them on the topic.

    Every message is decoded and flattened, each (video_id, frame_number) is kept once
    (its earliest delivery), and the class counts are summed per camera; messages
    without a camera are left out.
    """
    from tessera.operators import counts as ct

    flat = fr.flatten_messages(_messages(spark, folder, "partition", "offset", "value"))
    return ct.per_video_stats(fr.first_per_key(flat, ["partition", "offset"]))


def distinct_vehicle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many different vehicles passed each camera, each followed over the frames that show it.

    A frame that was delivered more than once counts by its earliest message.
    """
    messages = _messages(spark, folder, "partition", "offset", "broker_time", "value")
    order = ["broker_time", "partition", "offset"]
    decoded = fr.decoded(messages, [*fr.FRAME_KEY, "detections"], order).where("video_id is not null and frame_number is not null")
    return tracks.distinct_vehicles(fr.first_per_key(decoded.drop("_object"), order))


def late_frame_report(spark: SparkSession, folder: str, late_after_seconds: float = 60.0) -> DataFrame:
    """Per camera: how many frame messages reached the topic late and by how much."""
    return fr.delivery_delays(_messages(spark, folder, "broker_time", "value"), late_after_seconds)


def object_detection(spark: SparkSession, folder: str, detector_factory=None) -> DataFrame:
    """Objects detected on every sampled readable frame: class id, confidence and corners.

    With ``detector_factory`` the caller's detector runs on the executors; without one,
    the detector output recorded in ``frame_boxes`` is used for the sampled frames.
    """
    from tessera.operators import media

    frames = published_frames(spark, folder)
    if detector_factory is not None:
        return media.detect_objects(frames, detector_factory)
    return media.recorded_detections(frames, read_table(spark, folder, "frame_boxes"))


def frame_thumbnail(spark: SparkSession, folder: str, codec_factory=None) -> DataFrame:
    """Every sampled readable frame as a 320 × 240 JPEG thumbnail at quality 70."""
    from tessera.operators import media

    return media.thumbnails(published_frames(spark, folder), codec_factory or media.available_codec)


# --------------------------------------------------------------------------- SQL statements
# What the jobs above return, written as SQL over the tables (one view per table name);
# the test suite runs them with DuckDB and compares.

EVERY_FIFTH_FRAME_SQL = """
SELECT video_id, frame_number, pos_ms, decoded_at FROM video_frames WHERE frame_number % 5 = 0
"""

READABLE_FRAMES_BEFORE_FIRST_FAILURE_SQL = """
WITH first_failure AS (
  SELECT video_id, min(frame_number) AS f FROM video_frames WHERE jpeg IS NULL GROUP BY video_id)
SELECT v.video_id, v.frame_number, v.pos_ms, v.jpeg
FROM video_frames v LEFT JOIN first_failure ff ON v.video_id = ff.video_id
WHERE v.video_id IN (SELECT video_id FROM cameras WHERE video_id IS NOT NULL)
  AND (ff.f IS NULL OR v.frame_number < ff.f)
"""

NAMED_VEHICLE_BOXES_SQL = """
SELECT DISTINCT video_id, frame_number, box_no,
  CASE class_id WHEN 2 THEN 'car' WHEN 5 THEN 'bus' WHEN 7 THEN 'truck' WHEN 3 THEN 'motorbike' END AS type,
  confidence, bbox
FROM frame_boxes WHERE class_id IN (2, 5, 7, 3)
"""

CLASS_COUNTS_PER_READABLE_FRAME_SQL = """
WITH boxes AS (SELECT DISTINCT video_id, frame_number, box_no, class_id FROM frame_boxes),
counts AS (
  SELECT video_id, frame_number,
    count(*) FILTER (WHERE class_id = 2) AS car, count(*) FILTER (WHERE class_id = 5) AS bus,
    count(*) FILTER (WHERE class_id = 7) AS truck, count(*) FILTER (WHERE class_id = 3) AS motorbike
  FROM boxes GROUP BY video_id, frame_number)
SELECT f.video_id, f.frame_number,
  coalesce(car, 0)::INT AS car, coalesce(bus, 0)::INT AS bus, coalesce(truck, 0)::INT AS truck,
  coalesce(motorbike, 0)::INT AS motorbike,
  (coalesce(car, 0) + coalesce(bus, 0) + coalesce(truck, 0) + coalesce(motorbike, 0))::INT AS total_vehicles
FROM video_frames f LEFT JOIN counts c ON f.video_id = c.video_id AND f.frame_number = c.frame_number
WHERE f.jpeg IS NOT NULL
"""

FRAME_IMAGE_BASE64_SQL = """
SELECT video_id, frame_number, base64(jpeg) AS frame_base64 FROM video_frames WHERE jpeg IS NOT NULL
"""


VEHICLES_PER_CAMERA_FROM_SAMPLED_FRAMES_SQL = """
WITH first_failure AS (
  SELECT video_id, min(frame_number) AS f FROM video_frames WHERE jpeg IS NULL GROUP BY video_id),
sampled AS (
  SELECT v.video_id, v.frame_number FROM video_frames v LEFT JOIN first_failure ff ON v.video_id = ff.video_id
  WHERE v.video_id IN (SELECT video_id FROM cameras WHERE video_id IS NOT NULL)
    AND (ff.f IS NULL OR v.frame_number < ff.f) AND v.frame_number % 5 = 0),
boxes AS (SELECT DISTINCT video_id, frame_number, box_no, class_id FROM frame_boxes),
per_frame AS (
  SELECT s.video_id, s.frame_number,
    count(b.box_no) FILTER (WHERE b.class_id = 2) AS car, count(b.box_no) FILTER (WHERE b.class_id = 5) AS bus,
    count(b.box_no) FILTER (WHERE b.class_id = 7) AS truck, count(b.box_no) FILTER (WHERE b.class_id = 3) AS motorbike
  FROM sampled s LEFT JOIN boxes b ON s.video_id = b.video_id AND s.frame_number = b.frame_number
  GROUP BY s.video_id, s.frame_number)
SELECT video_id, sum(car + bus + truck + motorbike)::BIGINT AS total_vehicles, sum(car)::BIGINT AS car_count,
  sum(bus)::BIGINT AS bus_count, sum(truck)::BIGINT AS truck_count, sum(motorbike)::BIGINT AS motorbike_count,
  count(*)::BIGINT AS frames_processed
FROM per_frame GROUP BY video_id
"""

# Frame messages decoded in SQL: a field counts only when its JSON type is right.
_INT_JSON = "('UBIGINT', 'BIGINT')"
_DECODED_MESSAGES = f"""
raw AS (SELECT "partition", "offset", broker_time, value, decode(value) AS v FROM frame_messages),
obj AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j FROM raw),
decoded AS (
  SELECT "partition", "offset", broker_time, value, j IS NOT NULL AS is_object,
    CASE WHEN json_type(j, '$.video_id') = 'VARCHAR' THEN json_extract_string(j, '$.video_id') END AS video_id,
    CASE WHEN json_type(j, '$.frame_number') IN {_INT_JSON}
      THEN TRY_CAST(json_extract_string(j, '$.frame_number') AS INTEGER) END AS frame_number,
    CASE WHEN json_type(j, '$.timestamp') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
      THEN CAST(json_extract_string(j, '$.timestamp') AS DOUBLE) END AS ts,
    json_type(j, '$.vehicle_counts') = 'OBJECT' AS has_map,
    CASE WHEN json_type(j, '$.vehicle_counts.car') IN {_INT_JSON}
      THEN TRY_CAST(json_extract_string(j, '$.vehicle_counts.car') AS INTEGER) END AS car_count,
    CASE WHEN json_type(j, '$.vehicle_counts.bus') IN {_INT_JSON}
      THEN TRY_CAST(json_extract_string(j, '$.vehicle_counts.bus') AS INTEGER) END AS bus_count,
    CASE WHEN json_type(j, '$.vehicle_counts.truck') IN {_INT_JSON}
      THEN TRY_CAST(json_extract_string(j, '$.vehicle_counts.truck') AS INTEGER) END AS truck_count,
    CASE WHEN json_type(j, '$.vehicle_counts.motorbike') IN {_INT_JSON}
      THEN TRY_CAST(json_extract_string(j, '$.vehicle_counts.motorbike') AS INTEGER) END AS motorbike_count,
    CASE WHEN json_type(j, '$.total_vehicles') IN {_INT_JSON}
      THEN TRY_CAST(json_extract_string(j, '$.total_vehicles') AS INTEGER) END AS total_vehicles
  FROM obj),
flat AS (
  SELECT "partition", "offset", video_id, frame_number,
    CASE WHEN ts IS NOT NULL THEN to_timestamp(CAST(trunc(ts) AS BIGINT)) END AS capture_time,
    car_count, bus_count, truck_count, motorbike_count, total_vehicles
  FROM decoded)"""

FLATTENED_FRAME_MESSAGES_SQL = f"WITH {_DECODED_MESSAGES} SELECT * FROM flat"

WHOLE_TOPIC_BATCH_TOTALS_SQL = f"""
WITH {_DECODED_MESSAGES}
SELECT count(*)::BIGINT AS frames, sum(total_vehicles)::BIGINT AS total, sum(car_count)::BIGINT AS cars,
  sum(bus_count)::BIGINT AS buses, sum(truck_count)::BIGINT AS trucks, sum(motorbike_count)::BIGINT AS motorbikes
FROM flat
"""

FIRST_DELIVERY_PER_FRAME_SQL = f"""
WITH {_DECODED_MESSAGES},
kept AS (SELECT * FROM flat QUALIFY row_number() OVER (PARTITION BY video_id, frame_number
                                                      ORDER BY "partition", "offset") = 1)
SELECT *, ((SELECT count(*) FROM flat) - (SELECT count(*) FROM kept))::BIGINT AS removed FROM kept
"""

UNUSABLE_FRAME_MESSAGES_SQL = f"""
WITH {_DECODED_MESSAGES},
checked AS (
  SELECT "partition", "offset", broker_time, v,
    CASE WHEN NOT is_object THEN 'unparseable'
         WHEN video_id IS NULL THEN 'no_video_id'
         WHEN frame_number IS NULL THEN 'no_frame_number'
         WHEN NOT coalesce(has_map, false)
           OR json_type(j_counts, '$.car') IS NULL OR json_type(j_counts, '$.bus') IS NULL
           OR json_type(j_counts, '$.truck') IS NULL OR json_type(j_counts, '$.motorbike') IS NULL
           THEN 'missing_counts'
         WHEN total_vehicles IS DISTINCT FROM car_count + bus_count + truck_count + motorbike_count
           THEN 'total_mismatch' END AS reason
  FROM (SELECT d.*, r.v, CASE WHEN d.has_map THEN json_extract(o.j, '$.vehicle_counts') END AS j_counts
        FROM decoded d JOIN raw r USING ("partition", "offset") JOIN obj o USING ("partition", "offset")))
SELECT "partition", "offset", broker_time, reason, v AS raw FROM checked WHERE reason IS NOT NULL
"""

REDELIVERED_FRAME_KEYS_SQL = f"""
WITH {_DECODED_MESSAGES}
SELECT video_id, frame_number, count(*)::BIGINT AS deliveries, count(DISTINCT value)::BIGINT AS distinct_values,
  min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time,
  count(DISTINCT (car_count, bus_count, truck_count, motorbike_count, total_vehicles))::BIGINT AS count_variants
FROM decoded WHERE video_id IS NOT NULL AND frame_number IS NOT NULL
GROUP BY video_id, frame_number HAVING count(*) >= 2
"""

TOPIC_CLASS_SUMS_PER_CAMERA_SQL = f"""
WITH {_DECODED_MESSAGES},
kept AS (SELECT * FROM flat QUALIFY row_number() OVER (PARTITION BY video_id, frame_number
                                                      ORDER BY "partition", "offset") = 1)
SELECT video_id, coalesce(sum(total_vehicles), 0)::BIGINT AS total_vehicles,
  coalesce(sum(car_count), 0)::BIGINT AS car_count, coalesce(sum(bus_count), 0)::BIGINT AS bus_count,
  coalesce(sum(truck_count), 0)::BIGINT AS truck_count, coalesce(sum(motorbike_count), 0)::BIGINT AS motorbike_count,
  count(frame_number)::BIGINT AS frames_processed
FROM kept WHERE video_id IS NOT NULL GROUP BY video_id
"""

RECORDED_BOXES_OF_SAMPLED_FRAMES_SQL = """
WITH first_failure AS (
  SELECT video_id, min(frame_number) AS f FROM video_frames WHERE jpeg IS NULL GROUP BY video_id),
sampled AS (
  SELECT v.video_id, v.frame_number FROM video_frames v LEFT JOIN first_failure ff ON v.video_id = ff.video_id
  WHERE v.video_id IN (SELECT video_id FROM cameras WHERE video_id IS NOT NULL)
    AND (ff.f IS NULL OR v.frame_number < ff.f) AND v.frame_number % 5 = 0 AND v.jpeg IS NOT NULL)
SELECT DISTINCT b.video_id, b.frame_number, b.box_no, b.class_id, b.confidence, b.bbox
FROM frame_boxes b JOIN sampled s ON b.video_id = s.video_id AND b.frame_number = s.frame_number
"""
