"""Media operators: decoding videos into frames, running a detector and making thumbnails.

Codecs and networks are supplied by the caller as factories that the executors call
once per task, so model weights load once per worker process and never pass through
the driver. Decoding is sequential within a video, so videos are spread over tasks and
each task yields its frames in small Arrow batches.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRAME = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("frame_number", T.IntegerType()),
    T.StructField("pos_ms", T.LongType()),
    T.StructField("jpeg", T.BinaryType()),
])

BOX = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("frame_number", T.IntegerType()),
    T.StructField("box_no", T.IntegerType()),
    T.StructField("class_id", T.IntegerType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("bbox", T.ArrayType(T.DoubleType())),
])

# A decoder opens a video path and yields (pos_ms, image bytes or None) per frame.
Decoder = Callable[[str], Iterable[tuple[int, bytes | None]]]
# A detector maps image bytes to (class_id, confidence, [x1, y1, x2, y2]) per object.
Detector = Callable[[list[bytes]], list[list[tuple[int, float, list[float]]]]]


def extract_frames(videos: DataFrame, decoder_factory: Callable[[], Decoder], every: int | None = None,
                   batch_rows: int = 256) -> DataFrame:
    """One row per readable frame of each video, numbered from 1, up to the first failed read.

    ``videos`` has ``video_id`` and ``source_path``. With ``every``, only frames whose
    number is a multiple of it are kept (the stride is applied while decoding, before any
    detection work). A video that cannot be opened yields no rows. An error after its first
    frame is raised, so that Spark tries again and no video is cut short unnoticed.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = decoder_factory()
        for videos_pdf in batches:
            for vid, path in zip(videos_pdf["video_id"], videos_pdf["source_path"]):
                rows, number = [], 0
                try:
                    frames = decoder(path)
                    for number, (pos_ms, image) in enumerate(frames, start=1):
                        if image is None:
                            break
                        if every is None or number % every == 0:
                            rows.append((vid, number, int(pos_ms), image))
                        if len(rows) >= batch_rows:
                            yield pd.DataFrame(rows, columns=["video_id", "frame_number", "pos_ms", "jpeg"])
                            rows = []
                except OSError:
                    if number:
                        raise
                if rows:
                    yield pd.DataFrame(rows, columns=["video_id", "frame_number", "pos_ms", "jpeg"])

    spread = videos.select("video_id", "source_path").repartition("video_id")
    return spread.mapInPandas(decode, FRAME)


def detect_objects(frames: DataFrame, detector_factory: Callable[[], Detector]) -> DataFrame:
    """Boxes found by the caller's detector on every frame: class id, confidence, corners."""

    def detect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detector = detector_factory()
        for pdf in batches:
            found = detector(list(pdf["jpeg"]))
            rows = [
                (vid, int(num), i, int(cls), float(conf), [float(v) for v in box])
                for vid, num, dets in zip(pdf["video_id"], pdf["frame_number"], found)
                for i, (cls, conf, box) in enumerate(dets)
            ]
            yield pd.DataFrame(rows, columns=[f.name for f in BOX.fields])

    return frames.where(F.col("jpeg").isNotNull()).select("video_id", "frame_number", "jpeg").mapInPandas(detect, BOX)


def recorded_detections(frames: DataFrame, boxes: DataFrame) -> DataFrame:
    """Detector output as recorded in a box table, for the given frames; reruns once."""
    keys = frames.where(F.col("jpeg").isNotNull()).select("video_id", "frame_number")
    return boxes.dropDuplicates(["video_id", "frame_number", "box_no"]).join(
        keys, ["video_id", "frame_number"], "left_semi").select(*[f.name for f in BOX.fields])


def resize_bilinear(image: np.ndarray, width: int, height: int) -> np.ndarray:
    """Resize an (h, w, c) image to (height, width, c), aspect ratio not kept."""
    h, w = image.shape[:2]
    ys = (np.arange(height) + 0.5) * h / height - 0.5
    xs = (np.arange(width) + 0.5) * w / width - 0.5
    y0 = np.clip(np.floor(ys).astype(int), 0, h - 1)
    x0 = np.clip(np.floor(xs).astype(int), 0, w - 1)
    y1 = np.clip(y0 + 1, 0, h - 1)
    x1 = np.clip(x0 + 1, 0, w - 1)
    wy = np.clip(ys - y0, 0, 1)[:, None, None]
    wx = np.clip(xs - x0, 0, 1)[None, :, None]
    img = image.astype(np.float64)
    top = img[y0][:, x0] * (1 - wx) + img[y0][:, x1] * wx
    bottom = img[y1][:, x0] * (1 - wx) + img[y1][:, x1] * wx
    return np.clip(np.rint(top * (1 - wy) + bottom * wy), 0, 255).astype(np.uint8)


class Codec:
    """Image codec interface: ``decode(bytes) -> uint8 (h, w, 3)``, ``encode(array, quality) -> bytes``."""

    def decode(self, data: bytes) -> np.ndarray:
        raise NotImplementedError

    def encode(self, image: np.ndarray, quality: int) -> bytes:
        raise NotImplementedError


def available_codec() -> Codec | None:
    """A JPEG codec from an installed imaging library, or None when there is none."""
    try:
        import io

        from PIL import Image

        class PillowCodec(Codec):
            def decode(self, data: bytes) -> np.ndarray:
                return np.asarray(Image.open(io.BytesIO(data)).convert("RGB"))

            def encode(self, image: np.ndarray, quality: int) -> bytes:
                out = io.BytesIO()
                Image.fromarray(image).save(out, format="JPEG", quality=quality)
                return out.getvalue()

        return PillowCodec()
    except ImportError:
        return None


def thumbnails(frames: DataFrame, codec_factory: Callable[[], Codec | None], width: int = 320, height: int = 240,
               quality: int = 70) -> DataFrame:
    """Each frame resized to ``width`` × ``height`` and re-encoded at ``quality``.

    Frames the codec cannot read, or all frames when no codec is available, keep their
    original bytes with ``resized`` false, so that a message can still carry them.
    """

    @F.pandas_udf(T.StructType([T.StructField("thumbnail", T.BinaryType()),
                                T.StructField("resized", T.BooleanType())]))
    def thumb(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = codec_factory()
        for images in batches:
            out, ok = [], []
            for data in images:
                small = None
                if codec is not None:
                    with contextlib.suppress(OSError, ValueError):  # not an image
                        small = codec.encode(resize_bilinear(codec.decode(data), width, height), quality)
                out.append(data if small is None else small)
                ok.append(small is not None)
            yield pd.DataFrame({"thumbnail": out, "resized": ok})

    readable = frames.where(F.col("jpeg").isNotNull())
    return readable.withColumn("_t", thumb(F.col("jpeg"))).select(
        "video_id", "frame_number", "_t.thumbnail", "_t.resized")
