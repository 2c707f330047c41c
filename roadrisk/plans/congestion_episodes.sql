SELECT camera_id, video_path, min(window_start_sec) AS start_sec, max(window_start_sec) AS end_sec,
       count(*) AS n_windows, min(speed_mean_kmh) AS min_speed_kmh, max(occupancy_mean) AS max_occupancy
FROM (
  SELECT *, sum(CASE WHEN slow THEN 0 ELSE 1 END) OVER (PARTITION BY camera_id, video_path
            ORDER BY window_start_sec ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM (SELECT *, coalesce(speed_mean_kmh < 40, false) AS slow FROM w_src)
) WHERE slow
GROUP BY camera_id, video_path, run
