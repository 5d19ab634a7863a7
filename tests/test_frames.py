"""Frame message decoding, flattening, quarantine, de-duplication and per-frame counts."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.operators import frames as fr
from tessera.plans import vehicles

# Messages made up for the test, covering the malformed shapes a topic can carry.
GOOD = {"video_id": "cam-a", "frame_number": 5, "timestamp": 1700000000.987,
        "vehicle_counts": {"car": 2, "bus": 0, "truck": 1, "motorbike": 0}, "total_vehicles": 3,
        "detections": [{"type": "car", "confidence": "0.66", "bbox": "[1.0, 2.5, 3, 4]"},
                       {"type": "truck", "confidence": 0.5, "bbox": [1, 2, 3, 4]}],
        "frame_base64": "abcd"}
RAW = [
    json.dumps(GOOD),
    "{bad",
    "null",
    "[]",
    "",
    '{"video_id": "cam-b", "frame_number": 10, "timestamp"',
    json.dumps({"video_id": "cam-c", "frame_number": "x7", "timestamp": 1.5, "vehicle_counts": {"car": 1}}),
    json.dumps({"frame_number": 15, "timestamp": 2.5, "vehicle_counts": {"car": 1, "bus": 0, "truck": 0,
                                                                           "motorbike": 0}, "total_vehicles": 1}),
    json.dumps({"video_id": "cam-d", "frame_number": 20, "timestamp": 3.0,
                "vehicle_counts": {"car": 1, "bus": 1, "truck": 0, "motorbike": 0}, "total_vehicles": 5}),
    json.dumps({"video_id": "cam-a", "frame_number": 5, "timestamp": 9.0,
                "vehicle_counts": {"car": 9, "bus": 0, "truck": 0, "motorbike": 0}, "total_vehicles": 9}),
]


def _messages(spark, raws=RAW):
    rows = [(0, i, None if r is None else r.encode("utf-8")) for i, r in enumerate(raws)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary").withColumn(
        "broker_time", F.current_timestamp())


def test_decode_keeps_each_field_apart(spark):
    rows = {r["offset"]: r for r in fr.decode_frame_messages(_messages(spark)).collect()}
    good = rows[0]
    assert good["video_id"] == "cam-a" and good["frame_number"] == 5
    assert good["vehicle_counts"] == {"car": 2, "bus": 0, "truck": 1, "motorbike": 0}
    assert [d["confidence"] for d in good["detections"]] == [0.66, 0.5]
    assert [d["bbox"] for d in good["detections"]] == [[1.0, 2.5, 3.0, 4.0], [1.0, 2.0, 3.0, 4.0]]
    assert good["n_detections"] == 2 and good["thumbnail_chars"] == 4
    for bad in (1, 2, 3, 4, 5):
        assert all(rows[bad][c] is None for c in fr.MESSAGE_FIELDS[:6]), bad
    # A wrongly typed frame number only nulls itself.
    assert rows[6]["video_id"] == "cam-c" and rows[6]["frame_number"] is None
    assert rows[6]["timestamp"] == 1.5 and rows[6]["vehicle_counts"] == {"car": 1}


def test_flatten_truncates_time_and_keeps_missing_counts_null(spark):
    rows = {r["offset"]: r for r in fr.flatten_messages(_messages(spark)).collect()}
    assert rows[0]["capture_time"].strftime("%Y-%m-%d %H:%M:%S") == "2023-11-14 22:13:20"
    assert rows[6]["car_count"] == 1 and rows[6]["bus_count"] is None
    assert rows[8]["total_vehicles"] == 5  # passed on as sent, not recomputed


def test_quarantine_reasons_in_order(spark):
    got = {r["offset"]: r["reason"] for r in fr.quarantine_messages(_messages(spark)).collect()}
    assert got == {1: "unparseable", 2: "unparseable", 3: "unparseable", 4: "unparseable", 5: "unparseable",
                   6: "no_frame_number", 7: "no_video_id", 8: "total_mismatch"}


def test_batch_dedup_keeps_smallest_offset_and_counts_removed(spark):
    out = fr.dedup_batch(fr.flatten_messages(_messages(spark))).collect()
    keys = {(r["video_id"], r["frame_number"]): r for r in out}
    assert keys[("cam-a", 5)]["offset"] == 0
    # The five undecodable messages share the all-null key with the empty-key ones.
    assert all(r["removed"] == len(RAW) - len(out) for r in out)


def _python_decode(value: bytes):
    try:
        j = json.loads(value.decode("utf-8"))
    except Exception:
        return None
    return j if isinstance(j, dict) else None


def test_flatten_matches_python_on_the_topic(spark, sf001):
    table = pq.read_table(f"{sf001}/frame_messages.parquet").to_pylist()
    got = {(r["partition"], r["offset"]): r for r in vehicles.frame_counts_flatten(spark, sf001).collect()}
    assert len(got) == len(table)
    for rec in table:
        row = got[(rec["partition"], rec["offset"])]
        j = _python_decode(rec["value"])
        if j is None:
            assert row["video_id"] is None and row["car_count"] is None
            continue
        assert row["video_id"] == j.get("video_id")
        counts = j.get("vehicle_counts") or {}
        assert row["car_count"] == counts.get("car") and row["motorbike_count"] == counts.get("motorbike")
        ts = j.get("timestamp")
        if isinstance(ts, (int, float)):
            assert int(row["capture_time"].timestamp()) == math.trunc(ts)


def test_batch_totals_and_dedup_match_python(spark, sf001):
    table = pq.read_table(f"{sf001}/frame_messages.parquet").to_pylist()
    decoded = [_python_decode(r["value"]) for r in table]
    totals = vehicles.frame_batch_totals(spark, sf001).first()
    assert totals["frames"] == len(table)
    assert totals["total"] == sum(j.get("total_vehicles") or 0 for j in decoded if j)
    assert totals["cars"] == sum((j.get("vehicle_counts") or {}).get("car") or 0 for j in decoded if j)
    keys = set()
    for j in decoded:
        keys.add((j.get("video_id"), j.get("frame_number") if isinstance(j.get("frame_number"), int) else None)
                 if j else (None, None))
    dedup = vehicles.frame_batch_dedup(spark, sf001).collect()
    assert len(dedup) == len(keys)
    assert dedup[0]["removed"] == len(table) - len(keys)


def test_redeliveries_match_python(spark, sf001):
    table = pq.read_table(f"{sf001}/frame_messages.parquet").to_pylist()
    groups: dict = {}
    for rec in table:
        j = _python_decode(rec["value"])
        if not j or j.get("video_id") is None or not isinstance(j.get("frame_number"), int):
            continue
        groups.setdefault((j["video_id"], j["frame_number"]), []).append((rec, j))
    want = {k: v for k, v in groups.items() if len(v) >= 2}
    got = {(r["video_id"], r["frame_number"]): r for r in vehicles.frame_key_redeliveries(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, msgs in want.items():
        assert got[k]["deliveries"] == len(msgs)
        assert got[k]["distinct_values"] == len({m[0]["value"] for m in msgs})
        variants = {tuple((m[1].get("vehicle_counts") or {}).get(c) for c in ("car", "bus", "truck", "motorbike"))
                    + (m[1].get("total_vehicles"),) for m in msgs}
        assert got[k]["count_variants"] == len(variants)


def test_per_frame_counts_zero_filled_and_sum(spark, sf001):
    rows = vehicles.per_frame_class_counts(spark, sf001).collect()
    frames = pq.read_table(f"{sf001}/video_frames.parquet").to_pylist()
    assert len(rows) == sum(1 for f in frames if f["jpeg"] is not None)
    boxes = {(b["video_id"], b["frame_number"], b["box_no"]): b["class_id"]
             for b in pq.read_table(f"{sf001}/frame_boxes.parquet").to_pylist()}
    for r in rows:
        assert r["total_vehicles"] == r["car"] + r["bus"] + r["truck"] + r["motorbike"]
        want = sum(1 for (v, f, _), c in boxes.items() if v == r["video_id"] and f == r["frame_number"] and c == 2)
        assert r["car"] == want


def test_encode_decode_round_trip(spark, sf001):
    enc = vehicles.frame_message_encode(spark, sf001)
    msgs = enc.select("video_id", "frame_number", F.encode("value", "utf-8").alias("value"))
    dec = fr.decode_frame_messages(msgs.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)),
                                   keep=())
    counts = vehicles.per_frame_class_counts(spark, sf001).withColumnRenamed("total_vehicles", "want_total")
    joined = dec.join(counts, ["video_id", "frame_number"])
    bad = joined.where(
        (F.col("vehicle_counts")["car"] != F.col("car")) | (F.col("vehicle_counts")["bus"] != F.col("bus"))
        | (F.col("total_vehicles") != F.col("want_total")))
    assert joined.count() == counts.count()
    assert bad.count() == 0


def test_base64_has_no_line_breaks_and_round_trips(spark, sf001):
    import base64

    frames = {(f["video_id"], f["frame_number"]): f["jpeg"]
              for f in pq.read_table(f"{sf001}/video_frames.parquet").to_pylist() if f["jpeg"] is not None}
    for r in vehicles.thumbnail_base64(spark, sf001).collect():
        text = r["frame_base64"]
        assert "\n" not in text and "\r" not in text
        assert base64.b64decode(text) == frames[(r["video_id"], r["frame_number"])]
        assert len(text) == 4 * math.ceil(len(frames[(r["video_id"], r["frame_number"])]) / 3)


def test_extraction_stops_at_first_failure(spark):
    frames = spark.createDataFrame(
        [("v1", 1, 0, b"a"), ("v1", 2, 40, None), ("v1", 3, 80, b"c"), ("v2", 1, 0, b"x"), ("v3", 1, 0, b"y")],
        "video_id string, frame_number int, pos_ms long, jpeg binary")
    videos = spark.createDataFrame([("v1",), ("v2",), ("v9",)], "video_id string")
    got = sorted((r["video_id"], r["frame_number"]) for r in fr.readable_prefix(frames, videos).collect())
    assert got == [("v1", 1), ("v2", 1)]


def test_stride_keeps_original_numbers(spark):
    frames = spark.createDataFrame([(str(i), i) for i in range(1, 13)], "video_id string, frame_number int")
    assert sorted(r["frame_number"] for r in fr.stride_sample(frames).collect()) == [5, 10]


def test_vehicle_box_filter_and_counts_example(spark):
    boxes = spark.createDataFrame(
        [("v", 1, i, c, 0.5, [0.0, 0.0, 1.0, 1.0]) for i, c in enumerate([2, 0, 2, 7, 9])]
        + [("v", 1, 0, 2, 0.5, [0.0, 0.0, 1.0, 1.0])],
        "video_id string, frame_number int, box_no int, class_id int, confidence double, bbox array<double>")
    frames = spark.createDataFrame([("v", 1, b"j"), ("v", 2, b"k")], "video_id string, frame_number int, jpeg binary")
    got = {r["frame_number"]: r for r in fr.per_frame_class_counts(frames, boxes).collect()}
    assert (got[1]["car"], got[1]["bus"], got[1]["truck"], got[1]["motorbike"], got[1]["total_vehicles"]) == (2, 0, 1, 0, 3)
    assert got[2]["total_vehicles"] == 0
    assert [r["type"] for r in fr.vehicle_boxes(boxes).orderBy("box_no").collect()] == ["car", "car", "truck"]


def test_late_frame_report_matches_python(spark, sf001):
    table = pq.read_table(f"{sf001}/frame_messages.parquet").to_pylist()
    delays: dict = {}
    for rec in table:
        j = _python_decode(rec["value"])
        if not j or j.get("video_id") is None or not isinstance(j.get("timestamp"), (int, float)):
            continue
        delays.setdefault(j["video_id"], []).append(rec["broker_time"].timestamp() - j["timestamp"])
    got = {r["video_id"]: r for r in vehicles.late_frame_report(spark, sf001).collect()}
    assert set(got) == set(delays)
    for vid, ds_ in delays.items():
        assert got[vid]["messages"] == len(ds_)
        assert got[vid]["late_messages"] == sum(1 for d in ds_ if d > 60)
        assert abs(got[vid]["max_delay_s"] - max(ds_)) < 1e-3
        ranked = sorted(ds_)
        assert ranked[0] - 1e-3 <= got[vid]["median_delay_s"] <= ranked[-1] + 1e-3


def _py_fields(j):
    """Typed fields of a decoded message, as the decoder promises them."""
    def as_int(v):
        return v if isinstance(v, int) and not isinstance(v, bool) else None

    def as_float(v):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    def num(v):
        if isinstance(v, str):
            try:
                return float(v)
            except ValueError:
                return None
        return as_float(v)

    def box(v):
        if isinstance(v, str):
            try:
                v = json.loads(v)
            except ValueError:
                return None
        return [float(x) for x in v] if isinstance(v, list) else None

    dets = j.get("detections")
    det_rows = None
    if isinstance(dets, list):
        det_rows = [(d.get("type"), num(d.get("confidence")), box(d.get("bbox"))) for d in dets]
    base = j.get("frame_base64")
    return (j.get("video_id"), as_int(j.get("frame_number")), as_float(j.get("timestamp")),
            j.get("vehicle_counts"), as_int(j.get("total_vehicles")), det_rows,
            len(dets) if isinstance(dets, list) else None, len(base) if isinstance(base, str) else None)


def test_decode_matches_python_on_both_table_sets(spark, data_dir):
    import os

    for sub in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, sub)
        table = pq.read_table(f"{folder}/frame_messages.parquet").to_pylist()
        got = {(r["partition"], r["offset"]): r for r in vehicles.frame_message_decode(spark, folder).collect()}
        for rec in table:
            r = got[(rec["partition"], rec["offset"])]
            j = _python_decode(rec["value"])
            if j is None:
                assert r["video_id"] is None and r["detections"] is None and r["timestamp"] is None
                continue
            want = _py_fields(j)
            dets = None if r["detections"] is None else [(d["type"], d["confidence"], d["bbox"]) for d in r["detections"]]
            have = (r["video_id"], r["frame_number"], r["timestamp"], r["vehicle_counts"], r["total_vehicles"], dets,
                    r["n_detections"], r["thumbnail_chars"])
            assert have == want, (sub, rec["offset"])


def test_quarantine_matches_python_on_both_table_sets(spark, data_dir):
    import os

    for sub in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, sub)
        want = {}
        for rec in pq.read_table(f"{folder}/frame_messages.parquet").to_pylist():
            j = _python_decode(rec["value"])
            counts = j.get("vehicle_counts") if j else None
            if j is None:
                reason = "unparseable"
            elif j.get("video_id") is None:
                reason = "no_video_id"
            elif not isinstance(j.get("frame_number"), int):
                reason = "no_frame_number"
            elif not isinstance(counts, dict) or any(k not in counts for k in ("car", "bus", "truck", "motorbike")):
                reason = "missing_counts"
            elif j.get("total_vehicles") != sum(counts[k] for k in ("car", "bus", "truck", "motorbike")):
                reason = "total_mismatch"
            else:
                continue
            want[(rec["partition"], rec["offset"])] = reason
        got = {(r["partition"], r["offset"]): r["reason"] for r in vehicles.frame_message_quarantine(spark, folder).collect()}
        assert got == want, sub


def test_wrongly_typed_fields_are_null_and_quarantined(spark):
    # Messages made up for the test: each carries one field of the wrong JSON type.
    raws = [
        json.dumps({"video_id": 12, "frame_number": 5, "timestamp": 1.0,
                    "vehicle_counts": {"car": 1, "bus": 0, "truck": 0, "motorbike": 0}, "total_vehicles": 1}),
        json.dumps({"video_id": "a", "frame_number": "5", "timestamp": 1.0,
                    "vehicle_counts": {"car": 1, "bus": 0, "truck": 0, "motorbike": 0}, "total_vehicles": 1}),
        json.dumps({"video_id": "a", "frame_number": 5.0, "timestamp": "1.0",
                    "vehicle_counts": {"car": 1, "bus": 0, "truck": 0, "motorbike": 0}, "total_vehicles": "1"}),
        ' \n {"video_id": "b", "frame_number": 10, "timestamp": 2, "vehicle_counts": [], "total_vehicles": 0}',
    ]
    rows = {r["offset"]: r for r in fr.decode_frame_messages(_messages(spark, raws)).collect()}
    assert rows[0]["video_id"] is None and rows[0]["frame_number"] == 5
    assert rows[1]["video_id"] == "a" and rows[1]["frame_number"] is None
    assert rows[2]["frame_number"] is None and rows[2]["timestamp"] is None and rows[2]["total_vehicles"] is None
    assert rows[3]["video_id"] == "b" and rows[3]["timestamp"] == 2.0 and rows[3]["vehicle_counts"] is None
    reasons = {r["offset"]: r["reason"] for r in fr.quarantine_messages(_messages(spark, raws)).collect()}
    assert reasons == {0: "no_video_id", 1: "no_frame_number", 2: "no_frame_number", 3: "missing_counts"}
