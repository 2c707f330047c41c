-- Usable calibration, kept track rows inside the ROI, consecutive pairs per track, and the
-- per-window indicators built from them.
cal AS (
  SELECT camera_id, roi.x_min AS x_min, roi.x_max AS x_max, roi.y_min AS y_min, roi.y_max AS y_max,
         meters_per_pixel_y AS m, counting_line_y AS line, time_window_sec AS w,
         (roi.x_max - roi.x_min) * (roi.y_max - roi.y_min) AS area
  FROM cameras
  WHERE roi.x_min IS NOT NULL AND roi.x_max IS NOT NULL AND roi.y_min IS NOT NULL
    AND roi.y_max IS NOT NULL AND meters_per_pixel_y IS NOT NULL AND counting_line_y IS NOT NULL
    AND time_window_sec IS NOT NULL AND time_window_sec > 0
    AND (roi.x_max - roi.x_min) * (roi.y_max - roi.y_min) > 0
), kept AS (
  SELECT t.*, c.m, c.line, c.w, c.area
  FROM tracks t JOIN cal c ON t.camera_id = c.camera_id
  WHERE t.x_center BETWEEN c.x_min AND c.x_max AND t.y_center BETWEEN c.y_min AND c.y_max
), pairs AS (
  SELECT *,
         lag(y_center) OVER (PARTITION BY camera_id, video_path, track_id ORDER BY time_sec, frame_idx) AS py,
         lag(time_sec) OVER (PARTITION BY camera_id, video_path, track_id ORDER BY time_sec, frame_idx) AS pt
  FROM kept
), crossings AS (
  SELECT camera_id, video_path, track_id, min(time_sec) AS cross_time_sec, any_value(w) AS w
  FROM pairs WHERE py > line AND line >= y_center
  GROUP BY camera_id, video_path, track_id
), speeds AS (
  SELECT * FROM (
    SELECT camera_id, video_path, track_id, frame_idx, time_sec, w,
           abs(y_center - py) * m / (time_sec - pt) AS speed_mps
    FROM pairs WHERE time_sec - pt > 0
  ) WHERE speed_mps > 0 AND speed_mps < 60
), frames AS (
  SELECT camera_id, video_path, frame_idx, avg(time_sec) AS time_sec,
         coalesce(sum(width * height), 0) / any_value(area) AS occupancy_ratio, any_value(w) AS w
  FROM kept GROUP BY camera_id, video_path, frame_idx
), parts AS (
  SELECT camera_id, video_path, CAST(floor(t / w) * w AS BIGINT) AS window_start_sec,
         CAST(sum(c) AS BIGINT) AS crossings, count(v) AS speed_samples,
         CAST(sum(f) AS BIGINT) AS frames,
         avg(v) AS speed_mean_mps, avg(r) AS occupancy_mean
  FROM (
    SELECT camera_id, video_path, cross_time_sec AS t, w, 1 AS c, NULL::DOUBLE AS v, NULL::DOUBLE AS r, 0 AS f FROM crossings
    UNION ALL SELECT camera_id, video_path, time_sec, w, 0, speed_mps, NULL, 0 FROM speeds
    UNION ALL SELECT camera_id, video_path, time_sec, w, 0, NULL, occupancy_ratio, 1 FROM frames
  ) GROUP BY 1, 2, 3
), timeseries AS (
  SELECT camera_id, video_path, window_start_sec,
         CAST(CASE WHEN crossings > 0 THEN crossings END AS BIGINT) AS flow_count,
         speed_mean_mps, occupancy_mean, speed_mean_mps * 3.6 AS speed_mean_kmh
  FROM parts
)
