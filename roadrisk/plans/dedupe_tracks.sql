SELECT camera_id, video_path, frame_idx, any_value(time_sec) AS time_sec, track_id,
       any_value(x_center) AS x_center, any_value(y_center) AS y_center,
       any_value(width) AS width, any_value(height) AS height, count(*) AS copies
FROM tracks GROUP BY camera_id, video_path, frame_idx, track_id
