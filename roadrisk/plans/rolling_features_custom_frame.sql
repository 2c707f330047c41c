SELECT camera_id, video_path, window_start_sec,
  coalesce(avg(flow_count) OVER r, 0) AS flow_mean_n,
  coalesce(stddev_samp(flow_count) OVER r, 0) AS flow_std_n,
  coalesce(stddev_samp(flow_count) OVER r / nullif(avg(flow_count) OVER r, 0), 0) AS flow_cv_n,
  coalesce(flow_count - lag(flow_count) OVER o, 0) AS flow_delta_1,
  coalesce(avg(speed_mean_kmh) OVER r, 0) AS speed_mean_n,
  coalesce(stddev_samp(speed_mean_kmh) OVER r, 0) AS speed_std_n,
  coalesce(stddev_samp(speed_mean_kmh) OVER r / nullif(avg(speed_mean_kmh) OVER r, 0), 0) AS speed_cv_n,
  coalesce(speed_mean_kmh - lag(speed_mean_kmh) OVER o, 0) AS speed_delta_1,
  coalesce(avg(occupancy_mean) OVER r, 0) AS occ_mean_n,
  coalesce(stddev_samp(occupancy_mean) OVER r, 0) AS occ_std_n,
  coalesce(stddev_samp(occupancy_mean) OVER r / nullif(avg(occupancy_mean) OVER r, 0), 0) AS occ_cv_n,
  coalesce(occupancy_mean - lag(occupancy_mean) OVER o, 0) AS occ_delta_1
FROM w_src
WINDOW o AS (PARTITION BY camera_id, video_path ORDER BY window_start_sec),
       r AS (PARTITION BY camera_id, video_path ORDER BY window_start_sec
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
