"""Count-table jobs: maintenance, audits and the vehicle dashboard figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.constants import RECENT_ROWS
from tessera.operators import counts as ct
from tessera.operators import frames as fr
from tessera.schemas import COUNT_COLUMNS, COUNT_TABLE
from tessera.session import lineage_cut, written
from tessera.sources import stored_tables
from tessera.sources.tables import read_table


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "frame_counts", *COUNT_COLUMNS)


def merge_into_table(spark: SparkSession, root: str, messages: DataFrame, batch_id: int) -> int:
    """Append to the count table at ``root`` the frames of ``messages`` it does not hold.

    Returns the number of rows added. Stored rows are never changed; running the merge
    again, under the same ``batch_id`` or another, adds nothing.
    """
    stored = stored_tables.read(spark, root, COUNT_TABLE)
    additions = lineage_cut(ct.new_frames(stored, fr.flatten_messages(messages)))
    stored_tables.write_batch(additions, root, batch_id=batch_id)
    return additions.count()


def frame_counts_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The count table after merging in every frame of the topic it does not hold yet, written as a new table."""
    stored = _stored(spark, folder)
    messages = read_table(spark, folder, "frame_messages", "partition", "offset", "value")
    return written(stored.unionByName(ct.new_frames(stored, fr.flatten_messages(messages))), "merged-counts")


def count_table_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The count table with one row per stored frame, the earliest copy kept, written as a new table.

    The old table stays until readers are pointed to the new one, so none of them sees half of it.
    """
    return written(ct.compact(_stored(spark, folder)), "compacted-counts")


def site_vehicle_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stored frames and vehicles per camera site over the whole count table."""
    return ct.site_totals(_stored(spark, folder), read_table(spark, folder, "cameras", "video_id", "site"))


def hourly_vehicle_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frames and vehicles per camera and capture hour over the whole count table."""
    return ct.hourly_counts(_stored(spark, folder))


def frame_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled frames missing from the count table per camera, to find lost messages."""
    return ct.frame_gaps(read_table(spark, folder, "frame_counts", "video_id", "frame_number"))


def camera_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the expected sampled frames that reached the count table, per camera and day."""
    return ct.camera_uptime(
        read_table(spark, folder, "camera_runs", "video_id", "started_at", "run_ms"),
        read_table(spark, folder, "cameras", "video_id", "fps"),
        read_table(spark, folder, "frame_counts", "video_id", "frame_number", "capture_time"))


def count_table_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Frames on the topic against frames in the count table, per camera."""
    messages = read_table(spark, folder, "frame_messages", "partition", "offset", "value")
    return ct.reconciliation(fr.flatten_messages(messages), _stored(spark, folder))


def stored_duplicate_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Frames stored more than once, with the spread of their processing times."""
    return ct.stored_duplicates(_stored(spark, folder))


def per_video_load_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows and vehicles per camera over the whole count table."""
    return ct.load_check(read_table(spark, folder, "frame_counts", "video_id", "total_vehicles"))


def per_video_stats_full(spark: SparkSession, folder: str) -> DataFrame:
    """Per-camera class sums and frames over every stored row."""
    return ct.per_video_stats(_stored(spark, folder))


def recent_frames(spark: SparkSession, folder: str, n: int = RECENT_ROWS) -> DataFrame:
    """The ``n`` most recently processed count rows, newest first."""
    return ct.recent_window(_stored(spark, folder), n)


def headline_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle totals over the recent window."""
    return ct.headline_totals(ct.recent_window(_stored(spark, folder)))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each vehicle class over the recent window."""
    return ct.class_distribution(ct.recent_window(_stored(spark, folder)))


def per_video_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-camera sums over the recent window."""
    return ct.per_video_stats(ct.recent_window(_stored(spark, folder)))


def count_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Class counts of the recent window, oldest first."""
    return ct.count_timeline(ct.recent_window(_stored(spark, folder)))


def recent_frames_preview(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first ``n`` rows of the recent window, newest first."""
    return ct.recent_window(_stored(spark, folder)).where(F.col("seq") <= n)


def table_size_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, rows in the recent window and the latest processing time of the table."""
    return ct.size_freshness(read_table(spark, folder, "frame_counts", "processed_at"))


def vehicle_dashboard(spark: SparkSession, folder: str, n: int = RECENT_ROWS) -> DataFrame:
    """Every vehicle dashboard figure from one load of the recent window.

    The window (``n`` rows at most) is computed once and cached; the figures are
    returned in one long table ``(panel, item, metric, value)`` so a front end can draw
    them without querying the count table again.
    """
    stored = _stored(spark, folder)
    recent = ct.recent_window(stored, n).cache()

    def long(df: DataFrame, panel: str, item: str | None, metrics: list[str]) -> DataFrame:
        item_col = F.col(item).cast("string") if item else F.lit(None).cast("string")
        return df.select(
            F.lit(panel).alias("panel"), item_col.alias("item"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                for m in metrics])).alias("kv"),
        ).select("panel", "item", "kv.metric", "kv.value")

    parts = [
        long(ct.headline_totals(recent), "headline", None,
             ["total_vehicles", "cars", "buses", "trucks", "motorbikes"]),
        long(ct.class_distribution(recent), "class_distribution", "vehicle_class", ["vehicles", "share"]),
        long(ct.per_video_stats(recent), "per_video", "video_id",
             ["total_vehicles", *ct.CLASS_COLUMNS, "frames_processed"]),
        long(ct.count_timeline(recent), "timeline", "seq", ct.CLASS_COLUMNS),
        long(recent.where(F.col("seq") <= 100), "preview", "seq", ["frame_number", *ct.CLASS_COLUMNS, "total_vehicles"]),
        long(ct.size_freshness(stored, n).select(
            "records", "recent_records", (F.unix_micros("last_update") / 1e6).alias("last_update_epoch")),
            "freshness", None, ["records", "recent_records", "last_update_epoch"]),
    ]
    return reduce(DataFrame.unionByName, parts)


# --------------------------------------------------------------------------- SQL statements
# What the jobs above return, written as SQL over the tables (one view per table name);
# the test suite runs them with DuckDB and compares.

_VALUES = "capture_time, car_count, bus_count, truck_count, motorbike_count, total_vehicles"
_TIES = ", ".join(f"{c} ASC NULLS FIRST" for c in ["video_id", "frame_number", *_VALUES.split(", ")])
_RECENT = f"""
recent AS (
  SELECT row_number() OVER (ORDER BY processed_at DESC, {_TIES})::INT AS seq, *
  FROM frame_counts QUALIFY seq <= 500)"""

ROWS_AND_VEHICLES_PER_CAMERA_SQL = """
SELECT video_id, count(*)::BIGINT AS frames, sum(total_vehicles)::BIGINT AS vehicles
FROM frame_counts GROUP BY video_id
"""

CLASS_SUMS_PER_CAMERA_SQL = """
SELECT video_id, coalesce(sum(total_vehicles), 0)::BIGINT AS total_vehicles,
  coalesce(sum(car_count), 0)::BIGINT AS car_count, coalesce(sum(bus_count), 0)::BIGINT AS bus_count,
  coalesce(sum(truck_count), 0)::BIGINT AS truck_count,
  coalesce(sum(motorbike_count), 0)::BIGINT AS motorbike_count, count(frame_number)::BIGINT AS frames_processed
FROM {rows} WHERE video_id IS NOT NULL GROUP BY video_id
"""

WHOLE_TABLE_CLASS_SUMS_PER_CAMERA_SQL = CLASS_SUMS_PER_CAMERA_SQL.format(rows="frame_counts")

FRAMES_STORED_TWICE_SQL = f"""
SELECT video_id, frame_number, count(*)::BIGINT AS copies, min(processed_at) AS first_processed_at,
  max(processed_at) AS last_processed_at, count(DISTINCT ({_VALUES}))::BIGINT AS variants
FROM frame_counts WHERE video_id IS NOT NULL AND frame_number IS NOT NULL
GROUP BY video_id, frame_number HAVING count(*) >= 2
"""

EARLIEST_COPY_PER_FRAME_SQL = f"""
SELECT video_id, frame_number, {_VALUES}, processed_at FROM frame_counts
WHERE video_id IS NOT NULL AND frame_number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY video_id, frame_number
  ORDER BY processed_at, {", ".join(c + " ASC NULLS FIRST" for c in _VALUES.split(", "))}) = 1
"""

MOST_RECENT_ROWS_SQL = f"WITH {_RECENT} SELECT * FROM recent"

RECENT_HEADLINE_TOTALS_SQL = f"""
WITH {_RECENT}
SELECT coalesce(sum(total_vehicles), 0)::BIGINT AS total_vehicles, coalesce(sum(car_count), 0)::BIGINT AS cars,
  coalesce(sum(bus_count), 0)::BIGINT AS buses, coalesce(sum(truck_count), 0)::BIGINT AS trucks,
  coalesce(sum(motorbike_count), 0)::BIGINT AS motorbikes
FROM recent
"""

RECENT_CLASS_SHARES_SQL = f"""
WITH {_RECENT},
sums AS (SELECT 'car' AS vehicle_class, coalesce(sum(car_count), 0)::BIGINT AS vehicles FROM recent
  UNION ALL SELECT 'bus', coalesce(sum(bus_count), 0)::BIGINT FROM recent
  UNION ALL SELECT 'truck', coalesce(sum(truck_count), 0)::BIGINT FROM recent
  UNION ALL SELECT 'motorbike', coalesce(sum(motorbike_count), 0)::BIGINT FROM recent)
SELECT vehicle_class, vehicles,
  CASE WHEN sum(vehicles) OVER () = 0 THEN NULL ELSE vehicles / sum(vehicles) OVER () END AS share
FROM sums
"""

RECENT_CLASS_SUMS_PER_CAMERA_SQL = f"WITH {_RECENT} " + CLASS_SUMS_PER_CAMERA_SQL.format(rows="recent")

RECENT_TIMELINE_SQL = f"""
WITH {_RECENT}
SELECT row_number() OVER (ORDER BY processed_at ASC NULLS FIRST, {_TIES})::INT AS seq, processed_at,
  car_count, bus_count, truck_count, motorbike_count
FROM recent
"""

RECENT_PREVIEW_SQL = f"WITH {_RECENT} SELECT * FROM recent WHERE seq <= 100"

VEHICLES_PER_SITE_SQL = """
WITH per_camera AS (
  SELECT video_id, coalesce(sum(total_vehicles), 0) AS total_vehicles, coalesce(sum(car_count), 0) AS car_count,
    coalesce(sum(bus_count), 0) AS bus_count, coalesce(sum(truck_count), 0) AS truck_count,
    coalesce(sum(motorbike_count), 0) AS motorbike_count, count(frame_number) AS frames_processed
  FROM frame_counts WHERE video_id IS NOT NULL GROUP BY video_id),
sites AS (
  SELECT video_id, nullif(lower(regexp_replace(site, '^{ws}+|{ws}+$', '', 'g')), '') AS site FROM cameras)
SELECT s.site, count(*)::BIGINT AS cameras, sum(frames_processed)::BIGINT AS frames_processed,
  sum(total_vehicles)::BIGINT AS total_vehicles, sum(car_count)::BIGINT AS car_count,
  sum(bus_count)::BIGINT AS bus_count, sum(truck_count)::BIGINT AS truck_count,
  sum(motorbike_count)::BIGINT AS motorbike_count
FROM per_camera p LEFT JOIN sites s ON p.video_id = s.video_id GROUP BY s.site
""".replace("{ws}", "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}"
            "\\x{202F}\\x{205F}\\x{3000}]")

HOURLY_VEHICLES_PER_CAMERA_SQL = """
SELECT video_id, date_trunc('hour', capture_time) AS hour, count(*)::BIGINT AS frames,
  coalesce(sum(total_vehicles), 0)::BIGINT AS total_vehicles, coalesce(sum(car_count), 0)::BIGINT AS car_count,
  coalesce(sum(bus_count), 0)::BIGINT AS bus_count, coalesce(sum(truck_count), 0)::BIGINT AS truck_count,
  coalesce(sum(motorbike_count), 0)::BIGINT AS motorbike_count
FROM frame_counts WHERE video_id IS NOT NULL AND capture_time IS NOT NULL
GROUP BY video_id, date_trunc('hour', capture_time)
"""

MISSING_SAMPLED_FRAMES_SQL = """
WITH frames AS (SELECT DISTINCT video_id, frame_number FROM frame_counts
                WHERE video_id IS NOT NULL AND frame_number IS NOT NULL AND frame_number % 5 = 0),
ordered AS (SELECT video_id, frame_number,
              lead(frame_number) OVER (PARTITION BY video_id ORDER BY frame_number) AS next_frame FROM frames)
SELECT video_id, min(frame_number) AS first_frame, max(frame_number) AS last_frame,
  count(*)::BIGINT AS stored_frames,
  ((max(frame_number) - min(frame_number)) // 5 + 1 - count(*))::BIGINT AS missing_frames,
  count(*) FILTER (WHERE next_frame IS NOT NULL AND next_frame <> frame_number + 5)::BIGINT AS gaps
FROM ordered GROUP BY video_id
"""

TABLE_SIZE_AND_FRESHNESS_SQL = """
SELECT count(*)::BIGINT AS records, least(count(*), 500)::BIGINT AS recent_records, max(processed_at) AS last_update
FROM frame_counts
"""

DASHBOARD_FIGURES_SQL = f"""
WITH {_RECENT},
headline AS (
  SELECT coalesce(sum(total_vehicles), 0) AS total_vehicles, coalesce(sum(car_count), 0) AS cars,
    coalesce(sum(bus_count), 0) AS buses, coalesce(sum(truck_count), 0) AS trucks,
    coalesce(sum(motorbike_count), 0) AS motorbikes FROM recent),
shares AS (
  SELECT vehicle_class, vehicles,
    CASE WHEN sum(vehicles) OVER () = 0 THEN NULL ELSE vehicles / sum(vehicles) OVER () END AS share
  FROM (SELECT 'car' AS vehicle_class, coalesce(sum(car_count), 0) AS vehicles FROM recent
        UNION ALL SELECT 'bus', coalesce(sum(bus_count), 0) FROM recent
        UNION ALL SELECT 'truck', coalesce(sum(truck_count), 0) FROM recent
        UNION ALL SELECT 'motorbike', coalesce(sum(motorbike_count), 0) FROM recent)),
per_video AS (
  SELECT video_id, coalesce(sum(total_vehicles), 0) AS total_vehicles, coalesce(sum(car_count), 0) AS car_count,
    coalesce(sum(bus_count), 0) AS bus_count, coalesce(sum(truck_count), 0) AS truck_count,
    coalesce(sum(motorbike_count), 0) AS motorbike_count, count(frame_number) AS frames_processed
  FROM recent WHERE video_id IS NOT NULL GROUP BY video_id),
timeline AS (
  SELECT row_number() OVER (ORDER BY processed_at ASC NULLS FIRST, {_TIES}) AS seq,
    car_count, bus_count, truck_count, motorbike_count FROM recent),
fresh AS (SELECT count(*) AS records, least(count(*), 500) AS recent_records,
            epoch_us(max(processed_at)) / 1e6 AS last_update_epoch FROM frame_counts)
SELECT 'headline' AS panel, NULL::VARCHAR AS item, m AS metric, CAST(v AS DOUBLE) AS value
  FROM headline UNPIVOT (v FOR m IN (total_vehicles, cars, buses, trucks, motorbikes))
UNION ALL SELECT 'class_distribution', vehicle_class, 'vehicles', vehicles FROM shares
UNION ALL SELECT 'class_distribution', vehicle_class, 'share', share FROM shares
UNION ALL SELECT 'per_video', video_id, m, CAST(v AS DOUBLE)
  FROM per_video UNPIVOT (v FOR m IN (total_vehicles, car_count, bus_count, truck_count, motorbike_count,
                                      frames_processed))
UNION ALL SELECT 'timeline', CAST(seq AS VARCHAR), m, CAST(v AS DOUBLE)
  FROM timeline UNPIVOT INCLUDE NULLS (v FOR m IN (car_count, bus_count, truck_count, motorbike_count))
UNION ALL SELECT 'preview', CAST(seq AS VARCHAR), m, CAST(v AS DOUBLE)
  FROM (SELECT seq, frame_number, car_count, bus_count, truck_count, motorbike_count, total_vehicles
        FROM recent WHERE seq <= 100)
  UNPIVOT INCLUDE NULLS (v FOR m IN (frame_number, car_count, bus_count, truck_count, motorbike_count,
                                     total_vehicles))
UNION ALL SELECT 'freshness', NULL, m, CAST(v AS DOUBLE)
  FROM fresh UNPIVOT INCLUDE NULLS (v FOR m IN (records, recent_records, last_update_epoch))
"""

CAMERA_UPTIME_SQL = """
WITH rates AS (SELECT video_id, max(fps) AS fps FROM cameras GROUP BY video_id),
expected AS (
  SELECT video_id, started_at::DATE AS day,
         sum(greatest(floor(floor(run_ms * fps / 1000) / 5), 0))::BIGINT AS expected_frames
  FROM camera_runs JOIN rates USING (video_id) WHERE started_at IS NOT NULL GROUP BY video_id, started_at::DATE),
frames AS (
  SELECT video_id, frame_number, min(capture_time)::DATE AS day FROM frame_counts
  WHERE video_id IS NOT NULL AND capture_time IS NOT NULL AND frame_number % 5 = 0 GROUP BY video_id, frame_number),
arrived AS (SELECT video_id, day, count(*) AS n FROM frames GROUP BY video_id, day)
SELECT video_id, day, expected_frames, coalesce(n, 0)::BIGINT AS stored_frames,
       CASE WHEN expected_frames > 0 THEN coalesce(n, 0)::DOUBLE / expected_frames END AS uptime
FROM expected LEFT JOIN arrived USING (video_id, day)
"""
