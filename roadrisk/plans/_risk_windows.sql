-- Distinct timed accidents, windows labelled for a five-minute horizon, canonical signals and
-- rolling three-row features; every NULL becomes 0 at the end.
acc AS (
  SELECT DISTINCT camera_id, video_path, accident_id, accident_time_sec
  FROM accidents WHERE accident_time_sec IS NOT NULL
), labelled AS (
  SELECT w.*,
         CAST(EXISTS (SELECT 1 FROM acc a
                      WHERE a.camera_id = w.camera_id AND a.video_path = w.video_path
                        AND a.accident_time_sec BETWEEN w.window_start_sec
                                                    AND w.window_start_sec + 300) AS INTEGER)
           AS risk_label
  FROM w_src w
), rolled AS (
  SELECT *,
    avg(flow_count) OVER r3 AS flow_mean_3, stddev_samp(flow_count) OVER r3 AS flow_std_3,
    flow_count - lag(flow_count) OVER o AS flow_delta_1,
    avg(speed_mean_kmh) OVER r3 AS speed_mean_3, stddev_samp(speed_mean_kmh) OVER r3 AS speed_std_3,
    speed_mean_kmh - lag(speed_mean_kmh) OVER o AS speed_delta_1,
    avg(occupancy_mean) OVER r3 AS occ_mean_3, stddev_samp(occupancy_mean) OVER r3 AS occ_std_3,
    occupancy_mean - lag(occupancy_mean) OVER o AS occ_delta_1
  FROM labelled
  WINDOW o AS (PARTITION BY camera_id, video_path ORDER BY window_start_sec),
         r3 AS (PARTITION BY camera_id, video_path ORDER BY window_start_sec
                ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
), risk_windows AS (
  SELECT camera_id, video_path, window_start_sec,
    coalesce(CAST(flow_count AS BIGINT), 0) AS flow_count,
    coalesce(speed_mean_mps, 0) AS speed_mean_mps, coalesce(occupancy_mean, 0) AS occupancy_mean,
    coalesce(speed_mean_kmh, 0) AS speed_mean_kmh, risk_label,
    coalesce(flow_count, 0) AS flow_t, coalesce(speed_mean_kmh, 0) AS speed_t,
    coalesce(occupancy_mean, 0) AS occ_t,
    coalesce(flow_mean_3, 0) AS flow_mean_3, coalesce(flow_std_3, 0) AS flow_std_3,
    coalesce(flow_std_3 / nullif(flow_mean_3, 0), 0) AS flow_cv_3,
    coalesce(flow_delta_1, 0) AS flow_delta_1,
    coalesce(speed_mean_3, 0) AS speed_mean_3, coalesce(speed_std_3, 0) AS speed_std_3,
    coalesce(speed_std_3 / nullif(speed_mean_3, 0), 0) AS speed_cv_3,
    coalesce(speed_delta_1, 0) AS speed_delta_1,
    coalesce(occ_mean_3, 0) AS occ_mean_3, coalesce(occ_std_3, 0) AS occ_std_3,
    coalesce(occ_std_3 / nullif(occ_mean_3, 0), 0) AS occ_cv_3,
    coalesce(occ_delta_1, 0) AS occ_delta_1
  FROM rolled
)
