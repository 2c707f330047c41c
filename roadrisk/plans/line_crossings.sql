SELECT camera_id, video_path, track_id, cross_time_sec FROM crossings
