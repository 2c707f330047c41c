SELECT request_id, camera_id, video_path, target_sec, window_start_sec,
       abs(window_start_sec - target_sec) AS distance_sec,
       printf('%02d:%02d', CAST(floor(window_start_sec / 60) AS BIGINT),
              CAST(window_start_sec % 60 AS BIGINT)) AS clock
FROM (
  SELECT r.request_id, r.camera_id, r.video_path, r.target_sec, w.window_start_sec,
         row_number() OVER (PARTITION BY r.request_id ORDER BY
           CASE WHEN r.target_sec IS NULL THEN -w.window_start_sec
                ELSE abs(w.window_start_sec - r.target_sec) END, w.window_start_sec) AS rn
  FROM risk_requests r
  JOIN (SELECT DISTINCT camera_id, video_path, window_start_sec FROM window_indicators) w
    ON w.camera_id = r.camera_id AND w.video_path = r.video_path
) WHERE rn = 1
