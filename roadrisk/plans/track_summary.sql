SELECT b.camera_id, b.video_path, b.track_id, b.n_rows, b.first_sec, b.last_sec, b.first_frame,
       b.last_frame, b.dy, c.track_id IS NOT NULL AS crossed, s.mean_speed_mps
FROM (
  SELECT t.camera_id, t.video_path, t.track_id, count(*) AS n_rows, min(time_sec) AS first_sec,
         max(time_sec) AS last_sec, min(frame_idx) AS first_frame, max(frame_idx) AS last_frame,
         arg_max(y_center, (time_sec, frame_idx)) - arg_min(y_center, (time_sec, frame_idx)) AS dy
  FROM tracks t WHERE t.camera_id IN (SELECT camera_id FROM cal)
  GROUP BY 1, 2, 3
) b
LEFT JOIN crossings c USING (camera_id, video_path, track_id)
LEFT JOIN (SELECT camera_id, video_path, track_id, avg(speed_mps) AS mean_speed_mps
           FROM speeds GROUP BY 1, 2, 3) s USING (camera_id, video_path, track_id)
