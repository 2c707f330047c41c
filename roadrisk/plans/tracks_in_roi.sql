SELECT camera_id, video_path, frame_idx, time_sec, track_id, x_center, y_center, width, height FROM kept
