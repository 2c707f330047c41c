SELECT w.camera_id, count(DISTINCT w.video_path) AS videos, count(*) AS windows,
       CAST(coalesce(sum(w.flow_count), 0) AS BIGINT) AS vehicles,
       avg(w.speed_mean_kmh) AS mean_speed_kmh,
       coalesce(any_value(a.accidents), 0) AS accidents,
       avg(k.risk_label) AS risky_share
FROM w_src w
JOIN labelled_keys k USING (camera_id, video_path, window_start_sec)
LEFT JOIN (SELECT camera_id, count(DISTINCT accident_id) AS accidents FROM acc
           WHERE (camera_id, video_path) IN (SELECT camera_id, video_path FROM w_src)
           GROUP BY camera_id) a USING (camera_id)
GROUP BY w.camera_id
