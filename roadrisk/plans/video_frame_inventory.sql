SELECT f.video_path, f.camera_id, f.frames, f.first_frame, f.last_frame,
       f.last_frame - f.first_frame + 1 - f.frames AS missing, f.undecoded,
       v.frame_count AS expected,
       coalesce(v.frame_count IS NOT NULL AND f.frames = v.frame_count AND f.undecoded = 0, false)
         AS complete
FROM (SELECT video_path, any_value(camera_id) AS camera_id, count(*) AS frames,
             min(frame_idx) AS first_frame, max(frame_idx) AS last_frame,
             count(*) FILTER (WHERE image IS NULL) AS undecoded
      FROM frames GROUP BY video_path) f
LEFT JOIN videos v USING (video_path)
