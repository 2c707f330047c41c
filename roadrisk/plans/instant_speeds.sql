SELECT camera_id, video_path, track_id, frame_idx, time_sec, speed_mps FROM speeds
