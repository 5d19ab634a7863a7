"""Vehicles followed from sampled frame to sampled frame by the overlap of their boxes.

Boxes of two successive frames are linked if each overlaps the other most, so a box has at most
one link in each direction and the links form chains. Each chain is one vehicle. Frames meet in a join
by camera and frame number, which spreads a busy camera over all tasks, and the boxes of two frames
are compared within one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.constants import FRAME_STRIDE, VEHICLE_NAMES
from tessera.session import written

#: Share of their common area that two boxes must both cover to be the same vehicle.
LEAST_OVERLAP = 0.3


def box_area(box: Column) -> Column:
    return (box[2] - box[0]) * (box[3] - box[1])


def proper_box(box: Column) -> Column:
    """The corners of a box, or null unless they are four numbers that span an area."""
    return F.when((F.size(box) == 4) & (box[0] < box[2]) & (box[1] < box[3]), box)


def overlap(a: Column, b: Column) -> Column:
    """Intersection over union of two boxes."""
    common = (F.greatest(F.least(a[2], b[2]) - F.greatest(a[0], b[0]), F.lit(0.0))
              * F.greatest(F.least(a[3], b[3]) - F.greatest(a[1], b[1]), F.lit(0.0)))
    return common / (box_area(a) + box_area(b) - common)


def best_matches(vehicles: Column, others: Column) -> Column:
    """For each of ``vehicles`` the place in ``others`` of the box of its type that overlaps it most, the first of equals; else null."""
    def match(vehicle: Column) -> Column:
        def rated(other: Column, place: Column) -> Column:
            shared = overlap(vehicle["box"], other["box"])
            return F.when((vehicle["type"] == other["type"]) & (shared >= LEAST_OVERLAP),
                          F.struct(shared.alias("overlap"), (-place).alias("place")))

        return -F.array_max(F.transform(others, rated))["place"]

    return F.transform(vehicles, match)


def frame_links(frames: DataFrame, stride: int = FRAME_STRIDE) -> DataFrame:
    """(video_id, frame_number, type, place, next_place): boxes of ``frames`` and their match in the next sampled frame."""
    following = frames.select("video_id", (F.col("frame_number") - stride).alias("frame_number"), F.col("vehicles").alias("following"))
    pairs = frames.join(following, ["video_id", "frame_number"])
    matched = pairs.select("video_id", "frame_number", "vehicles", best_matches(F.col("vehicles"), F.col("following")).alias("ahead"),
                           best_matches(F.col("following"), F.col("vehicles")).alias("back"))
    places = matched.select("video_id", "frame_number", "back", F.posexplode(F.arrays_zip("vehicles.type", "ahead")).alias("place", "box"))
    return places.where(F.get("back", F.col("box.ahead")) == F.col("place")).select(
        "video_id", "frame_number", F.col("box.type").alias("type"), "place", F.col("box.ahead").alias("next_place"))


def longest_chains(links: DataFrame, stride: int = FRAME_STRIDE) -> DataFrame:
    """(video_id, type, hops): the most links in one chain.

    Every link learns how far its chain goes on by asking the link at its end, which doubles what is
    known in every round. Chains of a thousand links take ten rounds.
    """
    reach = written(links.withColumn("hops", F.lit(1)), "tracks")
    known = 1
    while (reach.agg(F.max("hops")).first()[0] or 0) >= known:
        ends = reach.select("video_id", F.col("frame_number").alias("end"), F.col("place").alias("end_place"),
                            F.col("hops").alias("more"), F.col("next_place").alias("last_place"))
        reach = written(
            reach.withColumns({"end": F.col("frame_number") + stride * F.col("hops"), "end_place": F.col("next_place")})
            .join(ends, ["video_id", "end", "end_place"], "left")
            .select("video_id", "frame_number", "type", "place", F.coalesce("last_place", "next_place").alias("next_place"),
                    (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops")), "tracks")
        known *= 2
    return reach.groupBy("video_id", "type").agg(F.max("hops").alias("hops"))


def distinct_vehicles(detections: DataFrame) -> DataFrame:
    """Per camera and vehicle type: ``detections``, the ``vehicles`` they belong to, and the ``longest_track`` of one vehicle.

    ``detections`` holds each frame once: ``video_id``, ``frame_number`` and an array of ``type`` and ``bbox``.
    """
    found = F.transform(F.filter("detections", lambda d: d["type"].isin(*VEHICLE_NAMES)),
                        lambda d: F.struct(d["type"].alias("type"), proper_box(d["bbox"]).alias("box")))
    frames = written(detections.select("video_id", "frame_number", found.alias("vehicles")).where(F.size("vehicles") > 0), "vehicles")
    links = written(frame_links(frames), "links")
    totals = frames.select("video_id", F.explode("vehicles.type").alias("type")).groupBy("video_id", "type").agg(
        F.count("*").alias("detections"))
    linked = links.groupBy("video_id", "type").agg(F.count("*").alias("links"))
    return totals.join(linked, ["video_id", "type"], "left").join(longest_chains(links), ["video_id", "type"], "left").select(
        "video_id", "type", "detections", (F.col("detections") - F.coalesce("links", F.lit(0))).alias("vehicles"),
        (F.coalesce("hops", F.lit(0)) + 1).cast("bigint").alias("longest_track"))
