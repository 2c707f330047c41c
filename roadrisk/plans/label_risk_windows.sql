SELECT w.camera_id, w.video_path, w.window_start_sec,
       CAST(count(a.accident_id) > 0 AS INTEGER) AS risk_label,
       count(a.accident_id) AS n_accidents
FROM (SELECT DISTINCT camera_id, video_path, window_start_sec FROM w_src) w
LEFT JOIN acc a ON a.camera_id = w.camera_id AND a.video_path = w.video_path
     AND a.accident_time_sec BETWEEN w.window_start_sec AND w.window_start_sec + 300
GROUP BY 1, 2, 3
