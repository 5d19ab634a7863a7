"""Frame operators: sampling, detector boxes, per-frame counts and the frame message.

A frame message is UTF-8 JSON with seven fields: ``video_id``, ``frame_number``,
``timestamp`` (epoch seconds at detection), ``vehicle_counts`` (class name to count),
``total_vehicles``, ``detections`` (``{type, confidence, bbox}`` per vehicle box) and
``frame_base64`` (the thumbnail). All functions take and return DataFrames and work the
same on a bounded table or on one micro-batch of a stream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.constants import FRAME_STRIDE, VEHICLE_CLASSES, VEHICLE_NAMES
from tessera.functions.encoding import base64_text, epoch_seconds, epoch_to_timestamp
from tessera.functions.text import as_array, looks_like_object, utf8_text
from tessera.session import lineage_cut, written

FRAME_KEY = ["video_id", "frame_number"]
BOX_KEY = ["video_id", "frame_number", "box_no"]
MESSAGE_FIELDS = [
    "video_id", "frame_number", "timestamp", "vehicle_counts",
    "total_vehicles", "detections", "frame_base64",
]
COUNT_FIELDS = ["video_id", "frame_number", "timestamp", "vehicle_counts", "total_vehicles"]


def _class_name(class_id: Column) -> Column:
    expr = None
    for cid, name in VEHICLE_CLASSES.items():
        expr = (F.when(class_id == cid, F.lit(name)) if expr is None
                else expr.when(class_id == cid, F.lit(name)))
    return expr


# --------------------------------------------------------------------------- frames


def stride_sample(frames: DataFrame, every: int = FRAME_STRIDE) -> DataFrame:
    """Keep frames whose number is a multiple of ``every``, under their original numbers."""
    return frames.where(F.col("frame_number") % F.lit(every) == 0)


def readable_prefix(frames: DataFrame, videos: DataFrame, every: int | None = None) -> DataFrame:
    """Frames of listed videos that come before the video's first failed read.

    With ``every``, only frames whose number is a multiple of it are returned; the first
    failure is still found among all frames.

    ``frames`` holds what the decoder yielded per video, a null ``jpeg`` marking a failed
    read; ``videos`` lists the videos (``video_id``). The listed videos and the first
    failure per video are one row per video. They are written first, so that Spark joins them
    by their real size: it broadcasts a small table, which leaves the frames and their image
    bytes where they are, and splits a busy camera's share of a shuffle.
    """
    first_failure = (
        frames.where(F.col("jpeg").isNull())
        .groupBy("video_id")
        .agg(F.min("frame_number").alias("_first_failure"))
    )
    listed = videos.select("video_id").where(F.col("video_id").isNotNull()).distinct()
    per_video = written(listed.join(first_failure, "video_id", "left"), "videos")
    kept = frames if every is None else stride_sample(frames, every)
    return (
        kept.join(per_video, "video_id")
        .where(F.col("_first_failure").isNull() | (F.col("frame_number") < F.col("_first_failure")))
        .drop("_first_failure")
    )


# --------------------------------------------------------------------------- boxes


def unique_boxes(boxes: DataFrame) -> DataFrame:
    """Detector boxes with reruns removed: identical rows share (video_id, frame_number, box_no)."""
    return boxes.dropDuplicates(BOX_KEY)


def vehicle_boxes(boxes: DataFrame) -> DataFrame:
    """Boxes of the four vehicle classes, named; no confidence cut is applied."""
    return (
        unique_boxes(boxes.where(F.col("class_id").isin(*VEHICLE_CLASSES)))
        .select(*BOX_KEY, _class_name(F.col("class_id")).alias("type"), "confidence", "bbox")
    )


def frame_detections(boxes: DataFrame) -> DataFrame:
    """One row per frame with boxes: its vehicle detections in ``box_no`` order.

    Boxes are shuffled once, by frame; the rerun duplicates are removed inside the same
    partitioning, so de-duplication and grouping share that one exchange.
    """
    vehicles = boxes.where(F.col("class_id").isin(*VEHICLE_CLASSES))
    by_frame = vehicles.select(*BOX_KEY, "class_id", "confidence", "bbox").repartition(*FRAME_KEY)
    dets = by_frame.dropDuplicates(BOX_KEY).select(
        *BOX_KEY,
        F.struct(
            F.col("box_no"),
            _class_name(F.col("class_id")).alias("type"),
            F.col("confidence"),
            F.col("bbox"),
        ).alias("d"),
    )
    return dets.groupBy(*FRAME_KEY).agg(
        F.transform(
            F.array_sort(F.collect_list("d")),
            lambda d: F.struct(d["type"].alias("type"), d["confidence"].alias("confidence"),
                               d["bbox"].alias("bbox")),
        ).alias("detections")
    )


def counts_from_detections(detections: Column) -> dict[str, Column]:
    """Zero-filled per-class counts of a detections array, keyed by class name."""
    dets = F.coalesce(detections, F.array().cast("array<struct<type:string,confidence:double,bbox:array<double>>>"))

    def of_type(name: str):
        return lambda d: d["type"] == F.lit(name)

    return {name: F.size(F.filter(dets, of_type(name))) for name in VEHICLE_NAMES}


def per_frame_class_counts(frames: DataFrame, boxes: DataFrame) -> DataFrame:
    """Counts of cars, buses, trucks and motorbikes on every readable frame, zero-filled."""
    readable = frames.where(F.col("jpeg").isNotNull()).select(*FRAME_KEY)
    vehicles = boxes.where(F.col("class_id").isin(*VEHICLE_CLASSES))
    by_frame = vehicles.select(*BOX_KEY, "class_id").repartition(*FRAME_KEY).dropDuplicates(BOX_KEY)
    counts = by_frame.groupBy(*FRAME_KEY).agg(
        *[F.count_if(F.col("class_id") == cid).cast("int").alias(name)
          for cid, name in VEHICLE_CLASSES.items()]
    )
    out = readable.join(counts, FRAME_KEY, "left").select(
        *FRAME_KEY, *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in VEHICLE_NAMES]
    )
    total = F.col("car") + F.col("bus") + F.col("truck") + F.col("motorbike")
    return out.withColumn("total_vehicles", total)


# --------------------------------------------------------------------------- messages


def build_frame_messages(
    frames: DataFrame,
    boxes: DataFrame,
    thumbnail: Column | None = None,
    clock: Column | None = None,
) -> DataFrame:
    """The seven message fields and the JSON ``value`` for every row of ``frames``.

    ``frames`` must hold ``video_id``, ``frame_number`` and ``jpeg``. ``thumbnail`` is the
    image column to carry (default: ``jpeg`` as is); ``clock`` the wall-clock timestamp
    (default: the current time). Frames without vehicles are kept with zero counts.
    """
    image = thumbnail if thumbnail is not None else F.col("jpeg")
    now = clock if clock is not None else F.current_timestamp()
    dets = frame_detections(boxes)
    base = frames.select(*FRAME_KEY, image.alias("_image")).join(dets, FRAME_KEY, "left")
    counts = counts_from_detections(F.col("detections"))
    detections = F.coalesce(
        F.col("detections"),
        F.array().cast("array<struct<type:string,confidence:double,bbox:array<double>>>"),
    )
    msg = base.select(
        *FRAME_KEY,
        epoch_seconds(now).alias("timestamp"),
        F.create_map(*[x for n in VEHICLE_NAMES for x in (F.lit(n), counts[n])]).alias("vehicle_counts"),
        (counts["car"] + counts["bus"] + counts["truck"] + counts["motorbike"]).alias("total_vehicles"),
        detections.alias("detections"),
        base64_text(F.col("_image")).alias("frame_base64"),
    )
    return msg.withColumn("value", encode_frame_value())


def encode_frame_value() -> Column:
    """JSON text of the seven message fields; null fields are written, not omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in MESSAGE_FIELDS]), {"ignoreNullFields": "false"})


_INT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_number(t: Column) -> Column:
    return t.isin(*_INT_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def _as(v: Column, types: list[str], target: str) -> Column:
    return F.when(_type_of(v).isin(*types), F.try_variant_get(v, "$", target))


def _detection(d: Column) -> Column:
    """One detection: a confidence or box written as a string is read as what it holds."""
    conf, box = F.variant_get(d, "$.confidence", "variant"), F.variant_get(d, "$.bbox", "variant")
    return F.struct(
        _as(F.variant_get(d, "$.type", "variant"), ["STRING"], "string").alias("type"),
        F.when(_type_of(conf) == "STRING", F.try_variant_get(conf, "$", "string").try_cast("double"))
        .when(_is_number(_type_of(conf)), F.try_variant_get(conf, "$", "double")).alias("confidence"),
        F.when(_type_of(box) == "STRING", F.from_json(F.try_variant_get(box, "$", "string"), "array<double>"))
        .otherwise(F.try_variant_get(box, "$", "array<double>")).alias("bbox"),
    )


def typed_fields(fields: Iterable[str] = MESSAGE_FIELDS) -> dict[str, Column]:
    """Typed message fields from the per-field variant columns that :func:`decoded` stages.

    A field holding the wrong JSON type (a string frame number, a numeric video id) is
    null while the others keep their values.
    """
    out: dict[str, Column] = {}
    for f in fields:
        v = F.col(f"_v_{f}")
        if f in ("video_id", "frame_base64"):
            out[f] = _as(v, ["STRING"], "string")
        elif f in ("frame_number", "total_vehicles"):
            out[f] = _as(v, _INT_TYPES, "int")
        elif f == "timestamp":
            out[f] = F.when(_is_number(_type_of(v)), F.try_variant_get(v, "$", "double"))
        elif f == "vehicle_counts":
            out[f] = F.when(_type_of(v).startswith("OBJECT"), F.try_variant_get(v, "$", "map<string,int>"))
        elif f == "detections":
            out[f] = F.transform(F.try_variant_get(v, "$", "array<variant>"), _detection)
    return out


def decoded(messages: DataFrame, fields: Iterable[str], keep: Iterable[str]) -> DataFrame:
    """``keep`` columns, ``_object`` (the value is a JSON object) and the typed ``fields``.

    Each message is parsed once into a variant; the requested fields are pulled out in
    the next projection and typed in the one after, so no step repeats the parse.
    """
    fields, keep = list(fields), list(keep)
    # Of a repeated key the last value counts, as in most parsers; by default it would be an error.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col("value").cast("string")
    # The always-true partition-id test makes this projection non-deterministic, which
    # stops Catalyst from pushing later filters on decoded fields below it (it would
    # inline the parse into the filter and so parse every message twice).
    parsed = messages.select(
        *keep, F.try_parse_json(as_array(text)).alias("_j"),
        (looks_like_object(text) & (F.spark_partition_id() >= F.lit(0))).alias("_brace"),
    )
    is_object = F.coalesce(F.col("_brace") & F.col("_j").isNotNull() & F.variant_get("_j", "$[1]", "variant").isNull(),
                           F.lit(False))
    staged = parsed.select(
        *keep, is_object.alias("_object"),
        *[F.when(is_object, F.variant_get("_j", f"$[0].{f}", "variant")).alias(f"_v_{f}") for f in fields],
    )
    cols = typed_fields(fields)
    return staged.select(*keep, "_object", *[cols[f].alias(f) for f in fields])


def decode_frame_messages(messages: DataFrame, keep: Iterable[str] = ("partition", "offset")) -> DataFrame:
    """Decode raw topic records into the seven typed fields plus two size columns."""
    keep = list(keep)
    dec = decoded(messages, MESSAGE_FIELDS, keep)
    return dec.select(
        *keep, *MESSAGE_FIELDS[:6],
        F.size("detections").alias("n_detections"),
        F.length("frame_base64").alias("thumbnail_chars"),
    ).withColumn("n_detections", F.when(F.col("detections").isNotNull(), F.col("n_detections")))


def flatten_counts(decoded: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Count-table columns from decoded fields: four class counts, capture time and total.

    A class missing from the map gives null, not 0; the total is passed on as sent.
    """
    counts = F.col("vehicle_counts")
    ts = F.col("timestamp")
    safe_ts = F.when(F.abs(ts) < F.lit(9.0e12), ts)
    return decoded.select(
        *keep,
        "video_id",
        "frame_number",
        epoch_to_timestamp(safe_ts.try_cast("long")).alias("capture_time"),
        counts.getItem("car").alias("car_count"),
        counts.getItem("bus").alias("bus_count"),
        counts.getItem("truck").alias("truck_count"),
        counts.getItem("motorbike").alias("motorbike_count"),
        F.col("total_vehicles"),
    )


def flatten_messages(messages: DataFrame, keep: Iterable[str] = ("partition", "offset")) -> DataFrame:
    """Raw topic records to count rows, decoding only the five fields the count needs."""
    return flatten_counts(decoded(messages, COUNT_FIELDS, keep), keep)


COUNT_VALUE_COLUMNS = ["capture_time", "car_count", "bus_count", "truck_count",
                       "motorbike_count", "total_vehicles"]


def batch_totals(flat: DataFrame) -> DataFrame:
    """Row count and five vehicle sums of a batch, before duplicates are removed."""
    return flat.agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum("total_vehicles").alias("total"),
        F.sum("car_count").alias("cars"),
        F.sum("bus_count").alias("buses"),
        F.sum("truck_count").alias("trucks"),
        F.sum("motorbike_count").alias("motorbikes"),
    )


def first_per_key(flat: DataFrame, order: list[str], key: list[str] = FRAME_KEY) -> DataFrame:
    """One row per key (null key parts compare equal): the row smallest by ``order``.

    A ``min`` over a struct is combined map-side, so a key holding a large share of the
    rows (the shared null key of undecodable messages) is reduced before the shuffle.
    """
    rest = [c for c in flat.columns if c not in key]
    picked = flat.groupBy(*key).agg(F.min(F.struct(*order, *[c for c in rest if c not in order])).alias("_s"))
    return picked.select(*key, *[F.col("_s")[c].alias(c) for c in rest])


def dedup_batch(flat: DataFrame) -> DataFrame:
    """One row per (video_id, frame_number), the smallest (partition, offset) surviving,
    with ``removed``: input rows minus output rows.

    The grouped rows are checkpointed before they are counted, so the batch is decoded once.
    """
    rest = [c for c in flat.columns if c not in FRAME_KEY]
    grouped = flat.groupBy(*FRAME_KEY).agg(
        F.min(F.struct("partition", "offset", *[c for c in rest if c not in ("partition", "offset")])).alias("_s"),
        F.count(F.lit(1)).alias("_n"),
    )
    grouped = lineage_cut(grouped)
    removed = F.lit(grouped.agg((F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long")).first()[0])
    return grouped.select(
        *[F.col("_s")[c].alias(c) for c in ("partition", "offset")], *FRAME_KEY,
        *[F.col("_s")[c].alias(c) for c in COUNT_VALUE_COLUMNS], removed.alias("removed"),
    )


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot become a usable count row, with the first failed check."""
    dec = decoded(messages, COUNT_FIELDS, ["partition", "offset", "broker_time", "value"])
    counts = F.col("vehicle_counts")
    has_all = F.lit(True)
    for n in VEHICLE_NAMES:
        has_all = has_all & F.array_contains(F.map_keys(counts), n)
    total_sum = sum((counts.getItem(n) for n in VEHICLE_NAMES[1:]), counts.getItem("car"))
    reason = (
        F.when(~F.col("_object"), F.lit("unparseable"))
        .when(F.col("video_id").isNull(), F.lit("no_video_id"))
        .when(F.col("frame_number").isNull(), F.lit("no_frame_number"))
        .when(counts.isNull() | ~has_all, F.lit("missing_counts"))
        .when(~F.col("total_vehicles").eqNullSafe(total_sum), F.lit("total_mismatch"))
    )
    flagged = dec.select("partition", "offset", "broker_time", "value", reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "broker_time", "reason", utf8_text(F.col("value")).alias("raw"))


def key_redeliveries(messages: DataFrame) -> DataFrame:
    """Frames delivered more than once, with how many distinct payloads and counts they had.

    Payloads are compared through their SHA-256 so that the shuffle carries 32 bytes per
    message instead of the whole value.
    """
    dec = decoded(messages, COUNT_FIELDS, ["broker_time", "value"])
    counts = F.col("vehicle_counts")
    keyed = dec.select(
        "video_id", "frame_number", "broker_time",
        F.sha2(F.col("value"), 256).alias("_digest"),
        F.struct(*[counts.getItem(n).alias(n) for n in VEHICLE_NAMES],
                 F.col("total_vehicles").alias("total")).alias("_counts"),
    ).where(F.col("video_id").isNotNull() & F.col("frame_number").isNotNull())
    # Equal bytes have equal counts, so repeats are reduced before payloads are told apart.
    payloads = keyed.groupBy(*FRAME_KEY, "_digest").agg(
        F.count("*").alias("_n"), F.min("broker_time").alias("_first"), F.max("broker_time").alias("_last"),
        F.first("_counts").alias("_counts"))
    return payloads.groupBy(*FRAME_KEY).agg(
        F.sum("_n").alias("deliveries"), F.count("*").alias("distinct_values"), F.min("_first").alias("first_broker_time"),
        F.max("_last").alias("last_broker_time"), F.count_distinct("_counts").alias("count_variants"),
    ).where(F.col("deliveries") >= 2)


def delivery_delays(messages: DataFrame, late_after_seconds: float = 60.0, accuracy: int = 10_000) -> DataFrame:
    """Per camera: messages with a timestamp, how many reached the topic late, and the
    delay between detection time and broker time (maximum, median and 95th percentile).

    Percentiles come from a bounded-memory sketch (``percentile_approx``), so a camera
    with a large share of the messages never gathers its delays in one place.
    """
    dec = decoded(messages, ["video_id", "timestamp"], ["broker_time"])
    delay = (F.unix_micros("broker_time") / F.lit(1_000_000.0)) - F.col("timestamp")
    rows = dec.where(F.col("video_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "video_id", delay.alias("delay"))
    return rows.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("delay") > late_after_seconds).alias("late_messages"),
        F.max("delay").alias("max_delay_s"),
        F.percentile_approx("delay", 0.5, accuracy).alias("median_delay_s"),
        F.percentile_approx("delay", 0.95, accuracy).alias("p95_delay_s"),
    )
