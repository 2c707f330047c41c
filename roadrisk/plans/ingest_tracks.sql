SELECT camera_id, video_path, count(*) AS rows_read, count(*) FILTER (WHERE ok) AS rows_stored,
       count(*) FILTER (WHERE NOT ok) AS rows_quarantined,
       count(DISTINCT CASE WHEN ok THEN track_id END) AS tracks
FROM (SELECT *, camera_id IS NOT NULL AND video_path IS NOT NULL AND frame_idx IS NOT NULL
              AND time_sec IS NOT NULL AND track_id IS NOT NULL AND x_center IS NOT NULL
              AND y_center IS NOT NULL AND width IS NOT NULL AND height IS NOT NULL AS ok
      FROM tracks)
GROUP BY camera_id, video_path
