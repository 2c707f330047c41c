SELECT camera_id, video_path, frame_idx,
       CASE WHEN fps IS NULL OR fps = 0 THEN NULL ELSE frame_idx / fps END AS time_sec,
       image IS NOT NULL AS has_image
FROM frames
