SELECT camera_id, video_path, frame_idx, time_sec, occupancy_ratio FROM frames
