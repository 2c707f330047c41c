SELECT camera_id, video_path, CAST(floor(time_sec / w) * w AS BIGINT) AS window_start_sec,
       count(*) AS stopped_pairs, count(DISTINCT track_id) AS stopped_tracks
FROM pairs WHERE time_sec > pt AND y_center = py
GROUP BY 1, 2, 3
