SELECT DISTINCT accident_id, camera_id, video_path, accident_time_sec, description,
       lower(trim(severity)) AS severity, reported_at
FROM accidents WHERE accident_time_sec IS NOT NULL AND accident_time_sec >= 0
