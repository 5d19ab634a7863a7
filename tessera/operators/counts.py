"""Count-table operators: merge, compaction, duplicate audit and the dashboard figures.

The count table has one row per stored frame: ``video_id``, ``frame_number``,
``capture_time``, four class counts, ``total_vehicles`` and ``processed_at`` (the time of
the batch that stored it). Reruns and replays can store a frame more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.constants import FRAME_STRIDE, RECENT_ROWS, VEHICLE_NAMES
from tessera.operators.frames import FRAME_KEY, first_per_key
from tessera.schemas import COUNT_COLUMNS

CLASS_COLUMNS = [f"{n}_count" for n in VEHICLE_NAMES]
TIE_BREAK = ["video_id", "frame_number", "capture_time", *CLASS_COLUMNS, "total_vehicles"]


def _key_present() -> Column:
    return F.col("video_id").isNotNull() & F.col("frame_number").isNotNull()


# --------------------------------------------------------------------------- maintenance


def new_frames(stored: DataFrame, flat: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Rows to add to the count table: one per frame key of ``flat`` not stored yet.

    ``flat`` holds flattened messages with ``partition`` and ``offset``; the message with
    the smallest (partition, offset) represents its key. Keys with a null part are
    never added. The anti-join shuffles only the key columns of the stored table.
    """
    when = processed_at if processed_at is not None else F.current_timestamp()
    candidates = first_per_key(flat.where(_key_present()), ["partition", "offset"])
    # Distinct first: copies of a stored key collapse map-side instead of piling into
    # one partition of the anti-join.
    stored_keys = stored.select(*FRAME_KEY).where(_key_present()).distinct()
    return candidates.join(stored_keys, FRAME_KEY, "left_anti").select(
        *FRAME_KEY, "capture_time", *CLASS_COLUMNS, "total_vehicles", when.alias("processed_at")
    )


def compact(stored: DataFrame) -> DataFrame:
    """One row per stored frame: the earliest stored copy, ties broken by the values."""
    rows = stored.select(*COUNT_COLUMNS).where(_key_present())
    order = ["processed_at", "capture_time", *CLASS_COLUMNS, "total_vehicles"]
    return first_per_key(rows, order).select(*COUNT_COLUMNS)


def stored_duplicates(stored: DataFrame) -> DataFrame:
    """Frames stored two or more times, with how many different value tuples they have."""
    values = F.struct(*[F.col(c) for c in ["capture_time", *CLASS_COLUMNS, "total_vehicles"]])
    return (
        stored.where(_key_present())
        .groupBy(*FRAME_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("processed_at").alias("first_processed_at"),
            F.max("processed_at").alias("last_processed_at"),
            F.count_distinct(values).alias("variants"),
        )
        .where(F.col("copies") >= 2)
    )


def load_check(stored: DataFrame) -> DataFrame:
    """Rows and vehicles per camera over the whole table, the null camera included."""
    return stored.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum("total_vehicles").alias("vehicles"),
    )


def per_video_stats(rows: DataFrame) -> DataFrame:
    """Per-camera class sums (0 when nothing to add) and frames with a frame number."""
    return (
        rows.where(F.col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(
            F.coalesce(F.sum("total_vehicles"), F.lit(0)).cast("long").alias("total_vehicles"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in CLASS_COLUMNS],
            F.count("frame_number").alias("frames_processed"),
        )
    )


# --------------------------------------------------------------------------- recent window


def newest_first() -> list[Column]:
    return [F.col("processed_at").desc()] + [F.col(c).asc_nulls_first() for c in TIE_BREAK]


def oldest_first() -> list[Column]:
    return [F.col("processed_at").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in TIE_BREAK]


def recent_window(stored: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """The ``n`` most recently processed rows, newest first, with their 1-based ``seq``.

    The cut is a top-k (each task keeps its best ``n`` rows), so only ``n`` rows per task
    reach the final merge; ``seq`` is then numbered over those ``n`` rows. Figures over
    the whole table (``per_video_stats`` on all rows, ``load_check``) aggregate the table
    directly instead of numbering it.
    """
    top = stored.select(*COUNT_COLUMNS).orderBy(*newest_first()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*newest_first())).cast("int").alias("seq"), *COUNT_COLUMNS)


def headline_totals(recent: DataFrame) -> DataFrame:
    """Total vehicles and per-class totals; 0 when nothing to add."""
    names = {"total_vehicles": "total_vehicles", "car_count": "cars", "bus_count": "buses",
             "truck_count": "trucks", "motorbike_count": "motorbikes"}
    return recent.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(a) for c, a in names.items()])


def class_distribution(recent: DataFrame) -> DataFrame:
    """Four rows: vehicles per class and its share of all counted vehicles."""
    sums = recent.agg(*[F.coalesce(F.sum(f"{n}_count"), F.lit(0)).cast("long").alias(n) for n in VEHICLE_NAMES])
    total = sum((F.col(n) for n in VEHICLE_NAMES[1:]), F.col(VEHICLE_NAMES[0]))
    rows = sums.select(
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("vehicle_class"), F.col(n).alias("vehicles"),
                     F.try_divide(F.col(n).cast("double"), total.cast("double")).alias("share"))
            for n in VEHICLE_NAMES
        ])).alias("r")
    )
    return rows.select("r.*")


def count_timeline(recent: DataFrame) -> DataFrame:
    """The recent rows oldest first, one point per row, with the four class counts."""
    return recent.select(
        F.row_number().over(Window.orderBy(*oldest_first())).cast("int").alias("seq"),
        "processed_at", *CLASS_COLUMNS,
    )


def size_freshness(stored: DataFrame, n: int = RECENT_ROWS) -> DataFrame:
    """All rows, rows in the recent window and the latest processing time."""
    return stored.agg(
        F.count(F.lit(1)).alias("records"),
        F.least(F.count(F.lit(1)), F.lit(n).cast("long")).alias("recent_records"),
        F.max("processed_at").alias("last_update"),
    )


def site_totals(stored: DataFrame, cameras: DataFrame) -> DataFrame:
    """Vehicle sums per camera site, sites compared after trimming and lower-casing.

    Per-camera sums are computed first (combined map-side), so the join with the camera
    list carries one row per camera; cameras without a site fall under a null site.
    """
    from tessera.functions.text import strip_whitespace

    per_camera = per_video_stats(stored)
    sites = cameras.select("video_id", F.lower(strip_whitespace(F.col("site"))).alias("site"))
    sites = sites.withColumn("site", F.when(F.length("site") > 0, F.col("site")))
    return (
        per_camera.join(sites, "video_id", "left")
        .groupBy("site")
        .agg(
            F.count(F.lit(1)).alias("cameras"),
            F.sum("frames_processed").alias("frames_processed"),
            F.sum("total_vehicles").alias("total_vehicles"),
            *[F.sum(c).alias(c) for c in CLASS_COLUMNS],
        )
    )


def hourly_counts(stored: DataFrame) -> DataFrame:
    """Stored frames and vehicles per camera and hour of capture (UTC), a time series
    that, unlike the raw timeline, does not grow with the frame rate."""
    from tessera.functions.encoding import utc_hour

    hour = utc_hour(F.col("capture_time"))
    return (
        stored.where(F.col("video_id").isNotNull() & F.col("capture_time").isNotNull())
        .groupBy("video_id", hour.alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("frames"),
            F.coalesce(F.sum("total_vehicles"), F.lit(0)).cast("long").alias("total_vehicles"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in CLASS_COLUMNS],
        )
    )


def frame_gaps(stored: DataFrame, every: int = 5) -> DataFrame:
    """Per camera, sampled frames missing from the count table between its first and last
    stored sampled frame, and how many separate gaps they form.

    No window over a camera's frames is needed (a busy camera would land in one task):
    counts come from aggregates, and a gap starts at each stored frame whose successor
    (``frame_number + every``) is not stored, found with an anti-join on the frame key.
    """
    frames = (
        stored.where(_key_present() & (F.col("frame_number") % F.lit(every) == 0))
        .select(*FRAME_KEY).distinct()
    )
    successors = frames.select("video_id", (F.col("frame_number") - F.lit(every)).alias("frame_number"))
    gap_starts = frames.join(successors, FRAME_KEY, "left_anti").groupBy("video_id").agg(
        (F.count(F.lit(1)) - F.lit(1)).alias("gaps"))
    spans = frames.groupBy("video_id").agg(
        F.min("frame_number").alias("first_frame"),
        F.max("frame_number").alias("last_frame"),
        F.count(F.lit(1)).alias("stored_frames"),
    )
    missing = ((F.col("last_frame") - F.col("first_frame")) / F.lit(every) + 1 - F.col("stored_frames")).cast("long")
    return spans.join(gap_starts, "video_id").select(
        "video_id", "first_frame", "last_frame", "stored_frames", missing.alias("missing_frames"),
        F.col("gaps").cast("long").alias("gaps"))


def utc_day(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def camera_uptime(runs: DataFrame, cameras: DataFrame, stored: DataFrame, every: int = FRAME_STRIDE) -> DataFrame:
    """Per camera and day with a run: sampled frames expected from the length of its runs, and those stored.

    A run counts on the day it started, a stored frame once, on the day of its earliest
    capture. ``uptime`` is null where nothing was expected.
    """
    rates = cameras.groupBy("video_id").agg(F.max("fps").alias("fps"))
    played = F.floor(F.col("run_ms") * F.col("fps") / 1000)
    expected = runs.join(rates, "video_id").where(F.col("started_at").isNotNull()).groupBy(
        "video_id", utc_day(F.col("started_at")).alias("day")).agg(
        F.sum(F.greatest(F.floor(played / every), F.lit(0))).cast("bigint").alias("expected_frames"))
    frames = stored.where("video_id is not null and capture_time is not null").where(F.col("frame_number") % every == 0)
    days = frames.groupBy("video_id", "frame_number").agg(utc_day(F.min("capture_time")).alias("day"))
    arrived = days.groupBy("video_id", "day").agg(F.count("*").alias("stored_frames"))
    return expected.join(arrived, ["video_id", "day"], "left").select(
        "video_id", "day", "expected_frames", F.coalesce("stored_frames", F.lit(0)).alias("stored_frames"),
        F.try_divide(F.coalesce("stored_frames", F.lit(0)).cast("double"), F.col("expected_frames")).alias("uptime"))


def reconciliation(topic: DataFrame, stored: DataFrame) -> DataFrame:
    """Per camera: frames on the topic and in the count table, with equal or other counts, or on one side only.

    Rows are first reduced to each frame's different counts, marked by the side they are on,
    then to frames; neither side is joined.
    """
    values = [*CLASS_COLUMNS, "total_vehicles"]
    sides = [df.select("video_id", "frame_number", *values, F.lit(side).alias("side")) for df, side in ((topic, 1), (stored, 2))]
    both = sides[0].unionByName(sides[1]).where("video_id is not null and frame_number is not null")
    counts = both.groupBy("video_id", "frame_number", *values).agg(F.bit_or("side").alias("side"))
    frames = counts.groupBy("video_id", "frame_number").agg(F.bit_or("side").alias("side"), F.max(F.col("side") == 3).alias("equal"))
    side, equal = F.col("side"), F.col("equal")
    return frames.groupBy("video_id").agg(
        F.count_if(side != 2).alias("topic_frames"), F.count_if(side != 1).alias("stored_frames"),
        F.count_if(equal).alias("matching"), F.count_if((side == 3) & ~equal).alias("differing"),
        F.count_if(side == 1).alias("missing"), F.count_if(side == 2).alias("extra"))
