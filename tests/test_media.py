"""Media operators with made-up codecs and models: decoding stops at the first failed
read, the stride is applied while decoding, detectors and thumbnails run per task."""

from __future__ import annotations

import numpy as np

from tessera.operators import media


def _decoder_factory():
    # Videos made up for the test: the path names how many frames decode before a failure.
    def decode(path):
        good, fail_at = (int(x) for x in path.split(":"))
        if good < 0:
            raise OSError("cannot open")
        for i in range(1, good + 3):
            yield (i - 1) * 40, None if i == fail_at else bytes([i % 256]) * 4

    return decode


def test_extract_frames_stops_at_first_failure_and_strides(spark):
    videos = spark.createDataFrame([("a", "12:8"), ("b", "6:0"), ("c", "-1:0")], "video_id string, source_path string")
    all_frames = sorted((r["video_id"], r["frame_number"]) for r in media.extract_frames(videos, _decoder_factory).collect())
    assert [f for v, f in all_frames if v == "a"] == list(range(1, 8))
    assert [f for v, f in all_frames if v == "b"] == list(range(1, 9))
    assert not [f for v, f in all_frames if v == "c"]
    strided = sorted(r["frame_number"] for r in media.extract_frames(videos, _decoder_factory, every=5).collect())
    assert strided == [5, 5]


def _detector_factory():
    # A made-up detector: one box per byte value above 2, class 2, at a fixed place.
    def detect(images):
        return [[(2, 0.5, [0.0, 0.0, 10.0, 10.0])] * max(0, (img[0] if img else 0) - 2) for img in images]

    return detect


def test_detect_objects_numbers_boxes_per_frame(spark):
    frames = spark.createDataFrame([("v", 1, bytes([4])), ("v", 2, bytes([1])), ("v", 3, None)],
                                   "video_id string, frame_number int, jpeg binary")
    rows = media.detect_objects(frames, _detector_factory).collect()
    assert sorted((r["frame_number"], r["box_no"]) for r in rows) == [(1, 0), (1, 1)]


class RawCodec(media.Codec):
    """A made-up codec: 4 bytes of height and width, then raw RGB pixels."""

    def decode(self, data):
        h, w = data[0] * 256 + data[1], data[2] * 256 + data[3]
        return np.frombuffer(data[4:], dtype=np.uint8).reshape(h, w, 3)

    def encode(self, image, quality):
        h, w = image.shape[:2]
        return bytes([h // 256, h % 256, w // 256, w % 256]) + image.tobytes()


def test_thumbnails_are_320_by_240(spark):
    img = np.arange(100 * 60 * 3, dtype=np.uint32).reshape(100, 60, 3).astype(np.uint8)
    data = RawCodec().encode(img, 70)
    frames = spark.createDataFrame([("v", 5, data), ("v", 10, b"junk")], "video_id string, frame_number int, jpeg binary")
    rows = {r["frame_number"]: r for r in media.thumbnails(frames, RawCodec).collect()}
    small = RawCodec().decode(rows[5]["thumbnail"])
    assert small.shape == (240, 320, 3) and rows[5]["resized"]
    assert rows[10]["thumbnail"] == b"junk" and not rows[10]["resized"]


def test_bilinear_resize_keeps_constant_images():
    img = np.full((7, 13, 3), 200, dtype=np.uint8)
    assert (media.resize_bilinear(img, 320, 240) == 200).all()
