SELECT camera_id, video_path, window_start_sec, risk_label FROM risk_windows
