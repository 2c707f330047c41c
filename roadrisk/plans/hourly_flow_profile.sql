SELECT w.camera_id, CAST(hour(v.started_at + to_seconds(CAST(w.window_start_sec AS DOUBLE))) AS INTEGER) AS hour,
       count(*) AS windows, CAST(coalesce(sum(w.flow_count), 0) AS BIGINT) AS vehicles,
       avg(w.speed_mean_kmh) AS mean_speed_kmh, avg(w.occupancy_mean) AS mean_occupancy
FROM w_src w JOIN videos v USING (video_path)
GROUP BY 1, 2
