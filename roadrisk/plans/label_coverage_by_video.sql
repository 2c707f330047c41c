SELECT k.camera_id, k.video_path,
       coalesce(l.windows, 0) AS windows, coalesce(l.risky, 0) AS risky_windows,
       coalesce(c.accidents, 0) AS accidents, coalesce(m.matched, 0) AS matched_accidents,
       CAST(l.risky AS DOUBLE) / nullif(l.windows, 0) AS positive_rate
FROM (SELECT camera_id, video_path FROM w_src UNION SELECT camera_id, video_path FROM accidents) k
LEFT JOIN (SELECT camera_id, video_path, count(*) AS windows,
                  CAST(sum(risk_label) AS BIGINT) AS risky
           FROM labelled_keys GROUP BY 1, 2) l USING (camera_id, video_path)
LEFT JOIN (SELECT camera_id, video_path, count(DISTINCT accident_id) AS accidents
           FROM accidents GROUP BY 1, 2) c USING (camera_id, video_path)
LEFT JOIN (SELECT a.camera_id, a.video_path, count(DISTINCT a.accident_id) AS matched
           FROM acc a JOIN (SELECT DISTINCT camera_id, video_path, window_start_sec FROM w_src) w
             ON w.camera_id = a.camera_id AND w.video_path = a.video_path
            AND a.accident_time_sec BETWEEN w.window_start_sec AND w.window_start_sec + 300
           GROUP BY 1, 2) m USING (camera_id, video_path)
