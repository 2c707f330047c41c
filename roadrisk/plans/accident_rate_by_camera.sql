SELECT h.camera_id, h.video_hours, coalesce(a.accidents, 0) AS accidents,
       coalesce(a.accidents, 0) / nullif(h.video_hours, 0) AS rate
FROM (SELECT camera_id, coalesce(sum(frame_count / fps / 3600.0), 0) AS video_hours
      FROM videos GROUP BY camera_id) h
LEFT JOIN (SELECT v.camera_id, count(DISTINCT x.accident_id) AS accidents
           FROM accidents x JOIN videos v USING (video_path)
           WHERE x.accident_time_sec IS NOT NULL
             AND x.accident_time_sec BETWEEN 0 AND v.frame_count / v.fps
           GROUP BY v.camera_id) a USING (camera_id)
