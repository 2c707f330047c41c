-- Distinct window keys with the five-minute label.
labelled_keys AS (
  SELECT w.camera_id, w.video_path, w.window_start_sec,
         CAST(EXISTS (SELECT 1 FROM acc a WHERE a.camera_id = w.camera_id
                        AND a.video_path = w.video_path
                        AND a.accident_time_sec BETWEEN w.window_start_sec
                                                    AND w.window_start_sec + 300) AS INTEGER)
           AS risk_label
  FROM (SELECT DISTINCT camera_id, video_path, window_start_sec FROM w_src) w
)
