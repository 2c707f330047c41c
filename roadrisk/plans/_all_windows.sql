-- Window keys from the exported indicators and from tracks together.
all_windows AS (
  SELECT camera_id, video_path, window_start_sec FROM window_indicators
  UNION SELECT camera_id, video_path, window_start_sec FROM timeseries
)
