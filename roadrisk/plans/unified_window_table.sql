SELECT camera_id, video_path, window_start_sec, flow_count, speed_mean_mps, occupancy_mean,
       speed_mean_kmh, 'tracks' AS source FROM timeseries
UNION ALL
SELECT e.camera_id, e.video_path, e.window_start_sec, CAST(e.flow_count AS BIGINT),
       e.speed_mean_mps, e.occupancy_mean, e.speed_mean_kmh, 'export'
FROM w_src e
WHERE NOT EXISTS (SELECT 1 FROM timeseries t WHERE t.camera_id = e.camera_id
                  AND t.video_path = e.video_path AND t.window_start_sec = e.window_start_sec)
