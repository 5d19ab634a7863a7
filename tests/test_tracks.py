"""Vehicles are followed as a plain tracker follows them."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tessera.operators import frames as fr
from tessera.operators.tracks import distinct_vehicles
from tessera.plans import vehicles

FRAMES = "video_id string, frame_number int, detections array<struct<type:string,confidence:double,bbox:array<double>>>"


def shared(a, b) -> float:
    def area(box):
        return (box[2] - box[0]) * (box[3] - box[1])

    if any(c is None or len(c) != 4 or None in c or c[0] >= c[2] or c[1] >= c[3] for c in (a, b)):
        return 0.0
    common = max(min(a[2], b[2]) - max(a[0], b[0]), 0.0) * max(min(a[3], b[3]) - max(a[1], b[1]), 0.0)
    return common / (area(a) + area(b) - common)


def plain_tracker(frames: dict) -> dict:
    """(camera, type) to detections, vehicles and longest track, frame by frame."""
    def best(box, others):
        rated = [(shared(box, other), -place) for place, other in enumerate(others)]
        return -max(rated)[1] if rated and max(rated)[0] >= 0.3 else None

    out = defaultdict(lambda: [0, 0, 0])
    tracks = {}
    for camera, number in sorted(frames):
        boxes = defaultdict(list)
        for type_, box in frames[camera, number]:
            boxes[type_].append(box)
        before = frames.get((camera, number - 5), [])
        for type_, now in boxes.items():
            earlier = [box for t, box in before if t == type_]
            for place, box in enumerate(now):
                match = best(box, earlier)
                linked = match is not None and best(earlier[match], now) == place
                length = tracks[camera, number - 5, type_, match] + 1 if linked else 1
                tracks[camera, number, type_, place] = length
                total = out[camera, type_]
                total[0] += 1
                total[1] += not linked
                total[2] = max(total[2], length)
    return {key: tuple(total) for key, total in out.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_counts_match_a_plain_tracker(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    order = ["broker_time", "partition", "offset"]
    messages = fr.decode_frame_messages(spark.read.parquet(f"{folder}/frame_messages.parquet"), order)
    frames = {}
    for m in sorted(messages.collect(), key=lambda m: tuple(m[c] for c in order)):
        if m["video_id"] is not None and m["frame_number"] is not None:
            frames.setdefault((m["video_id"], m["frame_number"]), [
                (d["type"], d["bbox"]) for d in m["detections"] or [] if d["type"] in ("car", "bus", "truck", "motorbike")])
    want = plain_tracker(frames)
    got = {(r["video_id"], r["type"]): tuple(r)[2:] for r in vehicles.distinct_vehicle_counts(spark, folder).collect()}
    assert got == want and max(v[2] for v in want.values()) > 1


def test_made_up_tracks(spark):
    def car(x, type_="car"):
        return (type_, 0.9, [float(x), 0.0, x + 10.0, 10.0])

    frames = [("a", 5 * n, [car(2 * n), car(2 * n, "bus"), car(500)]) for n in range(20)]  # three tracks of 20 frames
    frames += [("b", 0, [car(0), car(0), ("car", 0.9, [5.0, 5.0, 5.0, 9.0]), ("car", 0.9, None), ("person", 0.9, [0.0, 0.0, 9.0, 9.0])]),
               ("b", 5, [car(1)]), ("b", 15, [car(1)]), ("c", 0, None), ("c", 5, [])]
    got = {tuple(r) for r in distinct_vehicles(spark.createDataFrame(frames, FRAMES)).collect()}
    assert got == {("a", "car", 40, 2, 20), ("a", "bus", 20, 1, 20), ("b", "car", 6, 5, 2)}


def test_no_frames(spark):
    assert distinct_vehicles(spark.createDataFrame([], FRAMES)).count() == 0
