SELECT camera_id, video_path, window_start_sec,
       printf('%02d:%02d', CAST(floor(window_start_sec / 60) AS BIGINT),
              CAST(window_start_sec % 60 AS BIGINT)) AS clock,
       flow_count AS flow_t, speed_mean_kmh AS speed_t, occupancy_mean AS occ_t
FROM w_src
QUALIFY row_number() OVER (PARTITION BY camera_id, video_path ORDER BY window_start_sec DESC) = 1
