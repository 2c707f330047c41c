SELECT a.accident_id, a.camera_id, a.video_path,
       count(p.window_start_sec) AS pre_windows,
       avg(p.speed_mean_kmh) AS pre_speed_kmh, avg(p.flow_count) AS pre_flow,
       avg(p.occupancy_mean) AS pre_occupancy,
       any_value(s.all_speed_kmh) AS all_speed_kmh, any_value(s.all_flow) AS all_flow,
       any_value(s.all_occupancy) AS all_occupancy
FROM acc a
LEFT JOIN w_src p ON p.camera_id = a.camera_id AND p.video_path = a.video_path
     AND p.window_start_sec BETWEEN a.accident_time_sec - 300 AND a.accident_time_sec
LEFT JOIN (SELECT camera_id, video_path, avg(speed_mean_kmh) AS all_speed_kmh,
                  avg(flow_count) AS all_flow, avg(occupancy_mean) AS all_occupancy
           FROM w_src GROUP BY 1, 2) s
     ON s.camera_id = a.camera_id AND s.video_path = a.video_path
GROUP BY a.accident_id, a.camera_id, a.video_path
