SELECT w.camera_id, w.video_path, w.window_start_sec,
       CAST(count(a.accident_id) FILTER (WHERE a.accident_time_sec <= w.window_start_sec + 300) > 0 AS INTEGER) AS label_300,
       CAST(count(a.accident_id) FILTER (WHERE a.accident_time_sec <= w.window_start_sec + 600) > 0 AS INTEGER) AS label_600,
       CAST(count(a.accident_id) FILTER (WHERE a.accident_time_sec <= w.window_start_sec + 900) > 0 AS INTEGER) AS label_900,
       min(a.accident_time_sec) - w.window_start_sec AS next_accident_sec
FROM (SELECT DISTINCT camera_id, video_path, window_start_sec FROM w_src) w
LEFT JOIN acc a ON a.camera_id = w.camera_id AND a.video_path = w.video_path
     AND a.accident_time_sec >= w.window_start_sec
GROUP BY 1, 2, 3
