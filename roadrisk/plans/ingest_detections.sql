SELECT camera_id, video_path, count(*) AS rows_read, count(*) FILTER (WHERE ok) AS rows_stored,
       count(*) FILTER (WHERE NOT ok) AS rows_quarantined,
       count(*) FILTER (WHERE ok AND class_id IN (2, 3, 5, 7)) AS vehicle_rows,
       count(DISTINCT CASE WHEN ok THEN frame_idx END) AS frames_with_boxes
FROM (SELECT *, coalesce(x2 > x1 AND y2 > y1 AND confidence BETWEEN 0 AND 1
                         AND (appearance IS NULL OR len(appearance) = 64), false) AS ok
      FROM detections)
GROUP BY camera_id, video_path
