"""Messages are decoded only if they hold one JSON object and nothing else."""

from __future__ import annotations

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.operators import frames, reviews

VALUE = st.one_of(st.none(), st.booleans(), st.integers(-99, 10**6), st.text("ab1 \"'{}[]", max_size=5),
                  st.lists(st.integers(0, 3), max_size=2))
OBJECT = st.dictionaries(st.sampled_from(["video_id", "frame_number", "id", "review", "x"]), VALUE).map(json.dumps)
MESSAGE = st.one_of(
    OBJECT, st.tuples(OBJECT, st.sampled_from([" ", "\n", " xyz", "}", ",", ", null", "{}", ",{}", "//"])).map("".join),
    OBJECT.map(lambda t: t.replace('"', "'")), VALUE.map(json.dumps),
    st.just('{"video_id": "a", "video_id": "b", "frame_number": 5}'))


def parsed(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@settings(max_examples=8, deadline=None)
@given(st.lists(MESSAGE, min_size=40, max_size=80))
def test_decoding_agrees_with_a_json_parser(spark, texts):
    rows = spark.createDataFrame([(0, i, t.encode()) for i, t in enumerate(texts)], "partition int, offset int, value binary")
    frame = {r["offset"]: r for r in frames.decode_frame_messages(rows).collect()}
    review = {r["offset"]: r for r in reviews.decode_review_messages(rows).collect()}
    for i, text in enumerate(texts):
        want = parsed(text) or {}
        video, number = want.get("video_id"), want.get("frame_number")
        assert frame[i]["video_id"] == (video if isinstance(video, str) else None), text
        assert frame[i]["frame_number"] == (number if type(number) is int else None), text
        if isinstance(want.get("review"), str) or "review" not in want:
            assert review[i]["text"] == want.get("review"), text


def test_a_boolean_is_no_confidence(spark):
    value = b'{"detections": [{"type": "car", "confidence": true, "bbox": [1]}, {"type": "bus", "confidence": "0.5", "bbox": [2]}]}'
    row = frames.decode_frame_messages(spark.createDataFrame([(0, 0, value)], "partition int, offset int, value binary")).first()
    assert [d["confidence"] for d in row["detections"]] == [None, 0.5]
    assert not math.isnan(row["detections"][1]["confidence"])
