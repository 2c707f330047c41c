-- Window indicators computed from tracks, as the source of the labelled feature table.
w_src AS (
  SELECT camera_id, video_path, window_start_sec, CAST(flow_count AS DOUBLE) AS flow_count,
         speed_mean_mps, occupancy_mean, speed_mean_kmh
  FROM timeseries
)
