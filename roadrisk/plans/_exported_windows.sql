-- Exported window indicators, exact repeated rows counted once.
w_src AS (
  SELECT DISTINCT camera_id, video_path, window_start_sec, flow_count, speed_mean_mps,
         occupancy_mean, speed_mean_kmh
  FROM window_indicators
)
