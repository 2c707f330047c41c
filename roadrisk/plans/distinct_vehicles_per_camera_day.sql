SELECT t.camera_id, CAST(v.started_at + to_seconds(t.t0) AS DATE) AS day, count(*) AS vehicles_approx
FROM (SELECT camera_id, video_path, track_id, min(time_sec) AS t0 FROM tracks GROUP BY 1, 2, 3) t
JOIN videos v USING (video_path)
GROUP BY 1, 2
