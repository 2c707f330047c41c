SELECT * FROM risk_windows ORDER BY camera_id, video_path, window_start_sec LIMIT 5
