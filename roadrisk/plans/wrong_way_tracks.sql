SELECT camera_id, video_path, track_id,
       min(CASE WHEN py < line AND line <= y_center THEN time_sec END) AS reverse_time_sec,
       coalesce(bool_or(py > line AND line >= y_center), false) AS also_forward
FROM pairs GROUP BY camera_id, video_path, track_id
HAVING min(CASE WHEN py < line AND line <= y_center THEN time_sec END) IS NOT NULL
