SELECT camera_id, video_path, frame_idx, time_sec, x1 AS "left", y1 AS top, x2 - x1 AS width,
       y2 - y1 AS height, (x1 + x2) / 2 AS x_center, (y1 + y2) / 2 AS y_center, class_id,
       confidence
FROM detections WHERE class_id IN (2, 3, 5, 7)
