SELECT accident_id, camera_id, video_path, accident_time_sec,
       CASE WHEN accident_time_sec IS NULL THEN 'no_time'
            WHEN accident_time_sec < 0 THEN 'negative'
            WHEN NOT EXISTS (SELECT 1 FROM all_windows k WHERE k.camera_id = x.camera_id
                             AND k.video_path = x.video_path) THEN 'no_windows'
            ELSE 'out_of_range' END AS reason
FROM (SELECT DISTINCT accident_id, camera_id, video_path, accident_time_sec FROM accidents) x
WHERE accident_time_sec IS NULL OR NOT EXISTS (
  SELECT 1 FROM all_windows k WHERE k.camera_id = x.camera_id AND k.video_path = x.video_path
    AND x.accident_time_sec BETWEEN k.window_start_sec AND k.window_start_sec + 300)
