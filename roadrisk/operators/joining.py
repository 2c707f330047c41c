"""Records of one thing that were kept as several: tracks whose id changed, accidents logged twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk import SERIES
from roadrisk.session import ensure_checkpoint_dir

MOST_FRAMES = 30
MOST_PIXELS = 40.0
"""A track may continue another that ended at most so many frames before, if it begins at most so
far from where that one would be."""

SAME_ACCIDENT_SEC = 30.0
"""Reports of one video at most so far apart are of the same accident."""


def _continuations(tracks: DataFrame) -> DataFrame:
    """Tracks that continue another, as ``series, continues, track_id``: each is the other's nearest partner.
    Ends meet beginnings by video and span of ``MOST_FRAMES``, so no track meets all others."""
    # Plain numbers are summed up in place, one row per track; structs would have every row sorted first.
    centre = ["x_center", "y_center"]
    ends = tracks.groupBy(*SERIES, "track_id").agg(
        F.struct(F.min("frame_idx").alias("frame_idx"), *[F.min_by(c, "frame_idx").alias(c) for c in centre]).alias("first"),
        F.struct(F.max("frame_idx").alias("frame_idx"), *[F.max_by(c, "frame_idx").alias(c) for c in centre]).alias("last"))
    span = F.floor(F.col("last.frame_idx") / MOST_FRAMES)
    before = ends.select(*SERIES, F.col("track_id").alias("continues"), F.col("first").alias("_a"),
                         F.col("last").alias("_z"), F.explode(F.array(span, span + 1)).alias("_span"))
    after = ends.select(*SERIES, "track_id", F.col("first").alias("_b"),
                        F.floor(F.col("first.frame_idx") / MOST_FRAMES).alias("_span"))
    gap = F.col("_b.frame_idx") - F.col("_z.frame_idx")

    def miss(axis: str):
        step = F.coalesce(F.try_divide(F.col(f"_z.{axis}") - F.col(f"_a.{axis}"),
                                       F.col("_z.frame_idx") - F.col("_a.frame_idx")), F.lit(0.0))
        return F.col(f"_b.{axis}") - F.col(f"_z.{axis}") - step * gap

    near = before.join(after, [*SERIES, "_span"]).where(gap.between(1, MOST_FRAMES)).withColumn(
        "_miss", F.sqrt(miss("x_center") ** 2 + miss("y_center") ** 2)).where(F.col("_miss") <= MOST_PIXELS)
    best_next = F.min(F.struct("_miss", "track_id")).over(Window.partitionBy(*SERIES, "continues"))
    best_before = F.min(F.struct("_miss", "continues")).over(Window.partitionBy(*SERIES, "track_id"))
    return near.withColumns({"_next": best_next, "_before": best_before}).where(
        (F.col("_next.track_id") == F.col("track_id")) & (F.col("_before.continues") == F.col("continues"))
    ).select(*SERIES, "continues", "track_id")


def joined_tracks(tracks: DataFrame) -> DataFrame:
    """Per track the vehicle it belongs to: ``vehicle_id`` (the first track of its chain), ``part`` (place in the
    chain, from 1) and ``continues`` (the track before it).

    Every round doubles how far each track sees back along its chain, so a chain of n parts takes
    log2(n) rounds over the few tracks that continue another."""
    ensure_checkpoint_dir(tracks.sparkSession)
    links = _continuations(tracks).checkpoint()
    back = links.select(*SERIES, "track_id", F.col("continues").alias("head"), F.lit(1).alias("steps"))
    while True:
        further = back.select(*SERIES, F.col("track_id").alias("head"), F.col("head").alias("_head"),
                              F.col("steps").alias("_steps"))
        now = back.join(further, [*SERIES, "head"], "left").select(
            *SERIES, "track_id", F.coalesce("_head", "head").alias("head"),
            (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
            F.col("_head").isNotNull().alias("_moved")).checkpoint()
        back = now.drop("_moved")
        if now.where("_moved").isEmpty():
            break
    ids = tracks.select(*SERIES, "track_id").distinct()
    return ids.join(back, [*SERIES, "track_id"], "left").join(links, [*SERIES, "track_id"], "left").select(
        *SERIES, "track_id", F.coalesce("head", "track_id").alias("vehicle_id"),
        (F.coalesce("steps", F.lit(0)) + 1).cast("int").alias("part"), "continues")


def merged_accidents(accidents: DataFrame, within_sec: float = SAME_ACCIDENT_SEC) -> DataFrame:
    """One row per accident from a log that may hold several reports of it.

    Reports of a video belong together if their times lie at most ``within_sec`` apart, directly or
    through others between them. Reports without a usable time stand alone. The accident has the smallest id and
    time, the gravest severity named, the earliest report's date and the first description by id."""
    usable = F.coalesce(F.col("accident_time_sec") >= 0, F.lit(False))
    log = accidents.distinct().withColumn("_alone", F.when(~usable, F.col("accident_id")))
    in_time = Window.partitionBy(*SERIES, "_alone").orderBy("accident_time_sec", "accident_id")
    apart = F.col("accident_time_sec") - F.lag("accident_time_sec").over(in_time) > within_sec
    numbered = log.withColumn("_new", F.coalesce(apart, F.lit(False)).cast("int")).withColumn(
        "_event", F.sum("_new").over(in_time))
    grades = F.array(F.lit("low"), F.lit("medium"), F.lit("high"))
    grade = F.array_position(grades, F.lower(F.regexp_replace("severity", r"^\s+|\s+$", "")))
    described = F.when(F.col("description").isNotNull(), F.col("accident_id"))
    return numbered.groupBy(*SERIES, "_alone", "_event").agg(
        F.min("accident_id").alias("accident_id"), F.min("accident_time_sec").alias("accident_time_sec"),
        F.max(grade).alias("_grade"), F.min_by("description", described).alias("description"),
        F.min("reported_at").alias("first_reported_at"),
        F.array_sort(F.collect_set("accident_id")).alias("report_ids")).select(
        "accident_id", *SERIES, "accident_time_sec",
        F.when(F.col("_grade") > 0, F.get(grades, (F.col("_grade") - 1).cast("int"))).alias("severity"),
        "description", "first_reported_at", "report_ids")
