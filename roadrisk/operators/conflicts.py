"""What vehicles of one frame do to the road and to each other: covered area and near misses.

Both look at all vehicles of a frame together. A frame shows a few dozen at most, so they are gathered
into one array per frame; copies of rows are removed before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadrisk import SERIES
from roadrisk.operators.trajectories import collapse_copies

LEAST_FRAMES = 5
"""A speed is taken over at least so many frames, since single steps are noisy."""

COLLISION_SEC = 1.5
"""Vehicles that would touch within this time are in conflict."""


def _covered_area(boxes: Column) -> Column:
    """Area that at least one box covers. ``boxes`` are ``y1, y2, x1, x2``, sorted. The edges cut the frame
    into upright strips, and in each strip the boxes are intervals whose union is added up."""
    edges = F.array_sort(F.array_distinct(F.flatten(F.transform(boxes, lambda b: F.array(b["x1"], b["x2"])))))
    nothing = F.struct(F.lit(float("-inf")).alias("end"), F.lit(0.0).alias("length"))

    def add(strip: Column, b: Column) -> Column:
        more = F.greatest(F.lit(0.0), b["y2"] - F.greatest(b["y1"], strip["end"]))
        return F.struct(F.greatest(strip["end"], b["y2"]).alias("end"), (strip["length"] + more).alias("length"))

    def strips(at: Column) -> Column:
        pairs = F.arrays_zip(F.slice(at, F.lit(1), F.size(at) - 1).alias("left"),
                             F.slice(at, F.lit(2), F.size(at) - 1).alias("right"))
        return F.aggregate(pairs, F.lit(0.0), lambda area, s: area + (s["right"] - s["left"]) * F.aggregate(
            F.filter(boxes, lambda b: (b["x1"] <= s["left"]) & (b["x2"] >= s["right"])), nothing, add,
            lambda strip: strip["length"]))

    # The list of one binds the edges once, not once per use.
    return F.when(F.size(boxes) > 0, F.transform(F.array(edges), strips)[0]).otherwise(0.0)


def road_coverage(kept: DataFrame) -> DataFrame:
    """Per frame with a kept row (see ``rows_in_roi``): the number of ``vehicles`` and ``coverage``, the share of
    the region that their boxes cover. Overlaps count once and parts outside the region not at all, so it
    never exceeds 1. Boxes without a positive size cover nothing."""
    half_w, half_h = F.col("width") / 2, F.col("height") / 2
    box = F.struct(F.greatest(F.col("y_center") - half_h, "y_min").alias("y1"),
                   F.least(F.col("y_center") + half_h, "y_max").alias("y2"),
                   F.greatest(F.col("x_center") - half_w, "x_min").alias("x1"),
                   F.least(F.col("x_center") + half_w, "x_max").alias("x2"))
    sized = F.when((F.col("width") > 0) & (F.col("height") > 0), box)
    frames = collapse_copies(kept).groupBy(*SERIES, "frame_idx", "roi_area").agg(
        F.count("*").alias("vehicles"), F.array_sort(F.collect_list(sized)).alias("_boxes"))
    share = F.least(F.lit(1.0), _covered_area(F.col("_boxes")) / F.col("roi_area"))
    return frames.select(*SERIES, "frame_idx", "vehicles", share.alias("coverage"))


def near_misses(kept: DataFrame, within_sec: float = COLLISION_SEC) -> DataFrame:
    """Pairs of vehicles that would have touched within ``within_sec`` at the speeds they had.

    In a conflict the vehicle behind (smaller y) overlaps the other sideways and moves faster towards
    larger y. Speeds are taken since the latest kept row at least ``LEAST_FRAMES`` earlier. One row per
    pair, the smaller track id first: ``conflict_frames``, ``min_ttc_sec`` (shortest time to collision) and
    its first ``frame_idx``."""
    earlier = Window.partitionBy(*SERIES, "track_id").orderBy("frame_idx").rangeBetween(
        Window.unboundedPreceding, -LEAST_FRAMES)
    moving = collapse_copies(kept).withColumn("_before", F.last(F.struct("time_sec", "y_center")).over(earlier))
    elapsed = F.col("time_sec") - F.col("_before.time_sec")
    speed = (F.col("y_center") - F.col("_before.y_center")) / elapsed
    rows = moving.where((elapsed > 0) & (F.col("width") > 0) & (F.col("height") > 0)).groupBy(
        *SERIES, "frame_idx").agg(F.collect_list(F.struct(
            "track_id", "x_center", "y_center", "width", "height", speed.alias("v"))).alias("_seen"))

    def with_others(a: Column) -> Column:
        def conflict(b: Column) -> Column:
            gap = (b["y_center"] - b["height"] / 2) - (a["y_center"] + a["height"] / 2)
            beside = F.abs(a["x_center"] - b["x_center"]) >= (a["width"] + b["width"]) / 2
            ttc = F.when((a["y_center"] < b["y_center"]) & ~beside & (gap > 0) & (a["v"] > b["v"]),
                         gap / (a["v"] - b["v"]))
            return F.struct(F.least(a["track_id"], b["track_id"]).alias("track_id_1"),
                            F.greatest(a["track_id"], b["track_id"]).alias("track_id_2"), ttc.alias("ttc"))
        return F.filter(F.transform("_seen", conflict), lambda pair: pair["ttc"] <= within_sec)

    pairs = rows.where(F.size("_seen") > 1).select(
        *SERIES, "frame_idx", F.inline(F.flatten(F.transform("_seen", with_others))))
    return pairs.groupBy(*SERIES, "track_id_1", "track_id_2").agg(
        F.count("*").alias("conflict_frames"), F.min(F.struct("ttc", "frame_idx")).alias("_least")).select(
        *SERIES, "track_id_1", "track_id_2", "conflict_frames", F.col("_least.ttc").alias("min_ttc_sec"),
        "_least.frame_idx")
