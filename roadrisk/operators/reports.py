"""Reports over windows, accidents and videos.

Every report is a grouped aggregate or a window function partitioned by series; none
collects rows to the driver. Series-level frames are bounded by one video's windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk import SERIES
from roadrisk.operators.chunks import CHUNK_SEC, chunk_of, spread
from roadrisk.operators.labels import LEAD_TIME_SEC, accident_matches, accident_points

SLOW_KMH = 40.0
"""A window is slow, and part of a congestion episode, below this mean speed."""


def congestion_episodes(windows: DataFrame, slow_kmh: float = SLOW_KMH,
                        chunk_sec: float = CHUNK_SEC) -> DataFrame:
    """Maximal runs of consecutive slow windows (rows, not seconds) per series; a fast or
    NULL-speed window ends a run. One row per episode with its first and last window start,
    length, lowest speed and highest occupancy.

    Runs are numbered by the count of run-ending windows before each row. That count is
    taken within a time chunk and offset by the totals of the earlier chunks (a table of one
    row per chunk), so a run may cross chunks and still gets one number, and no task holds
    a whole series."""
    slow = F.col("speed_mean_kmh").isNotNull() & (F.col("speed_mean_kmh") < slow_kmh)
    w = windows.select("*", slow.alias("_slow"),
                       chunk_of(F.col("window_start_sec").cast("double"), chunk_sec)
                       .alias("_chunk"))
    ends = F.when(F.col("_slow"), 0).otherwise(1)
    within = F.sum(ends).over(Window.partitionBy(*SERIES, "_chunk").orderBy("window_start_sec")
                              .rowsBetween(Window.unboundedPreceding, 0))
    per_chunk = w.groupBy(*SERIES, "_chunk").agg(F.sum(ends).alias("_ends"))
    offsets = per_chunk.select(*SERIES, "_chunk", F.coalesce(F.sum("_ends").over(
        Window.partitionBy(*SERIES).orderBy("_chunk").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    runs = (w.select("*", within.alias("_within")).where("_slow")
            .join(offsets, [*SERIES, "_chunk"])
            .withColumn("_run", F.col("_offset") + F.col("_within")))
    return runs.groupBy(*SERIES, "_run").agg(
        F.min("window_start_sec").alias("start_sec"),
        F.max("window_start_sec").alias("end_sec"),
        F.count("*").alias("n_windows"),
        F.min("speed_mean_kmh").alias("min_speed_kmh"),
        F.max("occupancy_mean").alias("max_occupancy"),
    ).drop("_run")


def accident_precursor_profile(windows: DataFrame, accidents: DataFrame,
                               lead_time_sec: int = LEAD_TIME_SEC,
                               chunk_sec: float = CHUNK_SEC) -> DataFrame:
    """Per distinct accident with a time: traffic over the windows starting in
    ``[a - lead, a]`` (count and means, NULLs skipped) next to the means over every window
    of the same series. Accidents are copied into the chunks overlapping their lead time;
    the copies' sums and counts are added up, and the series means are a grouped
    aggregate, so no frame spans a whole series."""
    measures = ["speed_mean_kmh", "flow_count", "occupancy_mean"]
    w = windows.select(*SERIES, F.col("window_start_sec").cast("double").alias("t"),
                       chunk_of(F.col("window_start_sec").cast("double"), chunk_sec)
                       .alias("_chunk"), *measures, F.lit(1).alias("_w"))
    a = spread(accident_points(accidents).select(
        *SERIES, "accident_id", F.col("accident_time_sec").alias("t"), F.lit(0).alias("_w")),
        "t", float(lead_time_sec), 0.0, chunk_sec)
    line = w.unionByName(a, allowMissingColumns=True)
    pre = Window.partitionBy(*SERIES, "_chunk").orderBy("t").rangeBetween(
        -int(lead_time_sec), 0)
    parts = [F.sum("_w").over(pre).alias("_n")]
    for m in measures:
        parts += [F.sum(m).over(pre).alias(f"_s_{m}"), F.count(m).over(pre).alias(f"_c_{m}")]
    copies = line.select(*SERIES, "accident_id", "_w", *parts).where(F.col("_w") == 0)
    sums = copies.groupBy("accident_id", *SERIES).agg(
        F.sum("_n").cast("long").alias("pre_windows"),
        *[F.sum(f"_s_{m}").alias(f"_s_{m}") for m in measures],
        *[F.sum(f"_c_{m}").alias(f"_c_{m}") for m in measures])
    names = {"speed_mean_kmh": "speed_kmh", "flow_count": "flow", "occupancy_mean": "occupancy"}
    means = [F.try_divide(F.col(f"_s_{m}"), F.when(F.col(f"_c_{m}") > 0, F.col(f"_c_{m}")))
             .alias(f"pre_{names[m]}") for m in measures]
    overall = windows.groupBy(*SERIES).agg(
        *[F.avg(m).alias(f"all_{names[m]}") for m in measures])
    return sums.select("accident_id", *SERIES, "pre_windows", *means).join(
        overall, list(SERIES), "left").select(
        "accident_id", *SERIES, "pre_windows", "pre_speed_kmh", "pre_flow", "pre_occupancy",
        "all_speed_kmh", "all_flow", "all_occupancy")


def label_coverage(windows: DataFrame, accidents: DataFrame,
                   lead_time_sec: int = LEAD_TIME_SEC, chunk_sec: float = CHUNK_SEC) -> DataFrame:
    """Per series with a window or an accident row: windows, risky windows, distinct
    accidents, accidents that label at least one window, and the positive rate.

    One pass: windows and (distinct) accident reports share a time-ordered stream per
    series and chunk, where a forward range frame labels each window and a backward one
    counts the windows each accident labels; one grouped aggregate per series follows.
    Accidents are copied into every chunk their horizon reaches; distinct counts make the
    copies count once. Reports without a time are counted but match nothing."""
    keys = windows.select(*SERIES, "window_start_sec").distinct()
    t = F.col("window_start_sec").cast("double")
    w = keys.select(*SERIES, t.alias("t"), chunk_of(t, chunk_sec).alias("_chunk"),
                    F.lit(1).alias("_w"))
    reports = accidents.select(*SERIES, "accident_id", "accident_time_sec").distinct()
    timed = spread(reports.where(F.col("accident_time_sec").isNotNull())
                   .withColumn("t", F.col("accident_time_sec")), "t",
                   float(lead_time_sec), 0.0, chunk_sec)
    untimed = reports.where(F.col("accident_time_sec").isNull())
    line = w.unionByName(timed.withColumn("_w", F.lit(0)), allowMissingColumns=True)
    order = Window.partitionBy(*SERIES, "_chunk").orderBy("t")
    acc_ahead = F.count("accident_id").over(order.rangeBetween(0, int(lead_time_sec)))
    win_behind = F.sum("_w").over(order.rangeBetween(-int(lead_time_sec), 0))
    scanned = line.select(*SERIES, "accident_id", "_w", acc_ahead.alias("_ahead"),
                          win_behind.alias("_behind"))
    scanned = scanned.unionByName(untimed.select(*SERIES, "accident_id", F.lit(0).alias("_w")),
                                  allowMissingColumns=True)
    is_w = F.col("_w") == 1
    out = scanned.groupBy(*SERIES).agg(
        F.sum(F.col("_w")).cast("long").alias("windows"),
        F.sum(F.when(is_w & (F.col("_ahead") > 0), 1).otherwise(0)).cast("long")
        .alias("risky_windows"),
        F.count_distinct(F.when(~is_w, F.col("accident_id"))).alias("accidents"),
        F.count_distinct(F.when(~is_w & (F.col("_behind") > 0), F.col("accident_id")))
        .alias("matched_accidents"),
    )
    return out.withColumn("positive_rate", F.try_divide(
        F.col("risky_windows").cast("double"), F.when(F.col("windows") > 0, F.col("windows"))))


def camera_traffic_summary(windows: DataFrame, accidents: DataFrame,
                           lead_time_sec: int = LEAD_TIME_SEC,
                           chunk_sec: float = CHUNK_SEC) -> DataFrame:
    """Per camera with windows: videos, windows, vehicles (flow, NULL as 0), mean speed,
    distinct timed accidents of its windowed videos and the share of risky windows.

    One pass labels the windows (a forward range frame over windows and accidents per
    series and chunk); per-series sums and counts are then added up per camera, which is
    exact because an accident report belongs to one series."""
    t = F.col("window_start_sec").cast("double")
    w = windows.select(*SERIES, t.alias("t"), chunk_of(t, chunk_sec).alias("_chunk"),
                       "flow_count", "speed_mean_kmh", F.lit(1).alias("_w"))
    timed = spread(accident_points(accidents).withColumn("t", F.col("accident_time_sec")),
                   "t", float(lead_time_sec), 0.0, chunk_sec).withColumn("_w", F.lit(0))
    line = w.unionByName(timed, allowMissingColumns=True)
    order = Window.partitionBy(*SERIES, "_chunk").orderBy("t")
    ahead = F.count("accident_id").over(order.rangeBetween(0, int(lead_time_sec)))
    scanned = line.select("*", ahead.alias("_ahead"))
    is_w = F.col("_w") == 1
    per_series = scanned.groupBy(*SERIES).agg(
        F.sum("_w").alias("_windows"),
        F.sum(F.when(is_w & (F.col("_ahead") > 0), 1).otherwise(0)).alias("_risky"),
        F.sum("flow_count").alias("_flow"),
        F.sum("speed_mean_kmh").alias("_speed_sum"),
        F.count("speed_mean_kmh").alias("_speed_n"),
        F.count_distinct(F.when(~is_w, F.col("accident_id"))).alias("_acc"),
    ).where(F.col("_windows") > 0)
    return per_series.groupBy("camera_id").agg(
        F.count("*").alias("videos"),
        F.sum("_windows").cast("long").alias("windows"),
        F.coalesce(F.sum("_flow"), F.lit(0)).cast("long").alias("vehicles"),
        F.try_divide(F.sum("_speed_sum"), F.when(F.sum("_speed_n") > 0, F.sum("_speed_n")))
        .alias("mean_speed_kmh"),
        F.sum("_acc").cast("long").alias("accidents"),
        (F.sum("_risky") / F.sum("_windows")).alias("risky_share"),
    )


def hourly_flow_profile(windows: DataFrame, videos: DataFrame) -> DataFrame:
    """Per camera and wall-clock hour: windows, vehicles, mean speed and occupancy. A
    window's wall-clock time is its video's start plus the window start; windows of
    unknown videos are dropped."""
    starts = videos.select("video_path", "started_at")
    wall = F.col("started_at") + F.make_dt_interval(secs=F.col("window_start_sec").cast("double"))
    return (
        windows.join(starts, "video_path")
        .withColumn("hour", F.hour(wall).cast("int"))
        .groupBy("camera_id", "hour")
        .agg(F.count("*").alias("windows"),
             F.coalesce(F.sum("flow_count"), F.lit(0)).cast("long").alias("vehicles"),
             F.avg("speed_mean_kmh").alias("mean_speed_kmh"),
             F.avg("occupancy_mean").alias("mean_occupancy"))
    )


def speed_flow_curve(windows: DataFrame, width: int = 5) -> DataFrame:
    """Per camera and range of ``width`` vehicles a window: windows, mean speed and occupancy. A
    window without a count had no crossing and belongs to the first range."""
    flow = F.coalesce(F.col("flow_count"), F.lit(0.0))
    return windows.groupBy("camera_id", (F.floor(flow / width) * width).cast("long").alias("flow_from")).agg(
        F.count("*").alias("windows"), F.avg("speed_mean_kmh").alias("mean_speed_kmh"),
        F.avg("occupancy_mean").alias("mean_occupancy"))


def risk_trend(scored: DataFrame, videos: DataFrame, high: float = 0.8) -> DataFrame:
    """Per camera and day: windows, mean risk and windows rated High, the two counts also by hour
    of day. Windows of unknown videos have no day and are dropped."""
    wall = F.col("started_at") + F.make_dt_interval(secs=F.col("window_start_sec").cast("double"))
    timed = scored.join(videos.select("video_path", "started_at"), "video_path").select(
        "camera_id", F.to_date(wall).alias("day"), F.hour(wall).alias("hour"), "risk_prob",
        (F.col("risk_prob") >= high).alias("is_high"))

    def by_hour(condition) -> list:
        return [F.count_if(condition & (F.col("hour") == h)) for h in range(24)]

    return timed.groupBy("camera_id", "day").agg(
        F.count("*").alias("windows"), F.avg("risk_prob").alias("mean_prob"),
        F.count_if("is_high").alias("high_windows"), F.array(*by_hour(F.lit(True))).alias("windows_by_hour"),
        F.array(*by_hour(F.col("is_high"))).alias("high_by_hour"))


def accident_rate_by_camera(accidents: DataFrame, videos: DataFrame) -> DataFrame:
    """Per camera in the video register: recorded hours (videos with a known frame count),
    distinct accidents timed within their video's duration, and accidents per hour."""
    dur = videos.select("video_path", "camera_id",
                        F.try_divide(F.col("frame_count").cast("double"), F.col("fps"))
                        .alias("duration_sec"))
    hours = dur.groupBy("camera_id").agg(
        F.coalesce(F.sum(F.col("duration_sec") / 3600.0), F.lit(0.0)).alias("video_hours"))
    acc = (
        accident_points(accidents).drop("camera_id")
        .join(dur, "video_path")
        .where(F.col("accident_time_sec").between(F.lit(0.0), F.col("duration_sec")))
        .groupBy("camera_id").agg(F.count_distinct("accident_id").alias("accidents"))
    )
    return hours.join(acc, "camera_id", "left").select(
        "camera_id", "video_hours",
        F.coalesce("accidents", F.lit(0)).cast("long").alias("accidents"),
    ).withColumn("rate", F.try_divide(F.col("accidents").cast("double"),
                                      F.when(F.col("video_hours") != 0, F.col("video_hours"))))


def unmatched_accidents(windows: DataFrame, accidents: DataFrame,
                        lead_time_sec: int = LEAD_TIME_SEC) -> DataFrame:
    """Distinct accident reports that label no window of their series, with the first
    reason that applies: ``no_time``, ``negative``, ``no_windows`` or ``out_of_range``."""
    keys = windows.select(*SERIES, "window_start_sec").distinct()
    m = accident_matches(keys, accidents, lead_time_sec)
    timed = m.where(F.col("matched_windows") == 0).select(
        "accident_id", *SERIES, "accident_time_sec",
        F.when(F.col("accident_time_sec") < 0, F.lit("negative"))
        .when(F.col("series_windows") == 0, F.lit("no_windows"))
        .otherwise(F.lit("out_of_range")).alias("reason"))
    untimed = (accidents.where(F.col("accident_time_sec").isNull())
               .select("accident_id", *SERIES, "accident_time_sec").distinct()
               .withColumn("reason", F.lit("no_time")))
    return timed.unionByName(untimed)
