"""Properties of the frame message: decoding what was encoded gives the fields back, and
published messages read back from a file topic decode to the same frames."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import frames as fr
from tessera.plans import reviews, vehicles

box = st.tuples(st.integers(0, 79), st.floats(0.25, 0.99, allow_nan=False),
                st.lists(st.floats(0, 2000, allow_nan=False), min_size=4, max_size=4))
frame = st.tuples(st.text(min_size=1, max_size=8), st.integers(1, 10_000), st.binary(min_size=0, max_size=40),
                  st.lists(box, max_size=6))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(frame, min_size=1, max_size=5, unique_by=lambda f: (f[0], f[1])))
def test_encode_then_decode_returns_the_fields(spark, frames):
    fdf = spark.createDataFrame([(v, n, j) for v, n, j, _ in frames], "video_id string, frame_number int, jpeg binary")
    bdf = spark.createDataFrame(
        [(v, n, i, c, conf, bb) for v, n, _, boxes in frames for i, (c, conf, bb) in enumerate(boxes)],
        "video_id string, frame_number int, box_no int, class_id int, confidence double, bbox array<double>")
    clock = F.lit("2026-03-02 10:00:00.123456").cast("timestamp")
    msgs = fr.build_frame_messages(fdf, bdf, clock=clock)
    want = {(r["video_id"], r["frame_number"]): r for r in msgs.collect()}
    raw = msgs.select(F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                      F.encode("value", "utf-8").alias("value"))
    got = fr.decode_frame_messages(raw, keep=()).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r["video_id"], r["frame_number"])]
        assert r["vehicle_counts"] == w["vehicle_counts"] and r["total_vehicles"] == w["total_vehicles"]
        assert r["total_vehicles"] == sum(w["vehicle_counts"].values())
        assert [tuple(d) for d in r["detections"]] == [tuple(d) for d in w["detections"]]
        assert r["timestamp"] == w["timestamp"]


def test_published_frames_read_back_decode_to_the_same_frames(spark, sf001, scratch):
    vehicles.frame_publish(spark, sf001, path=f"{scratch}/frames")
    values = spark.read.text(f"{scratch}/frames").select(F.encode("value", "utf-8").alias("value"))
    decoded = fr.decode_frame_messages(values.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0)),
                                       keep=())
    published = vehicles.frame_publish(spark, sf001)
    got = sorted((r["video_id"], r["frame_number"], r["total_vehicles"]) for r in decoded.collect())
    want = sorted((r["video_id"], r["frame_number"], r["total_vehicles"]) for r in published.collect())
    assert got == want and got


def test_published_reviews_are_json_lines(spark, sf001, scratch):
    reviews.review_publish(spark, sf001, path=f"{scratch}/reviews")
    lines = [json.loads(r[0]) for r in spark.read.text(f"{scratch}/reviews").collect()]
    feed = spark.read.parquet(f"{sf001}/review_feed.parquet").count()
    assert len(lines) == feed and sorted(x["id"] for x in lines) == list(range(feed))
