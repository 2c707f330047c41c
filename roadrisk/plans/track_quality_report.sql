SELECT r.camera_id, r.video_path, r.rows, r.rows - d.distinct_rows AS repeated_rows, d.tracks,
       d.short_tracks, r.null_size_rows, r.outside_roi_rows, q.same_time_pairs, d.frame_gaps
FROM (
  SELECT t.camera_id, t.video_path, count(*) AS rows,
         count(*) FILTER (WHERE width IS NULL OR height IS NULL) AS null_size_rows,
         count(*) FILTER (WHERE NOT coalesce(x_center BETWEEN c.roi.x_min AND c.roi.x_max
                                             AND y_center BETWEEN c.roi.y_min AND c.roi.y_max,
                                             false)) AS outside_roi_rows
  FROM tracks t LEFT JOIN cameras c ON c.camera_id = t.camera_id
  GROUP BY 1, 2
) r
JOIN (
  SELECT camera_id, video_path, CAST(sum(n) AS BIGINT) AS distinct_rows, count(*) AS tracks,
         count(*) FILTER (WHERE n < 3) AS short_tracks, CAST(sum(hi - lo + 1 - n) AS BIGINT) AS frame_gaps
  FROM (SELECT camera_id, video_path, track_id, count(DISTINCT frame_idx) AS n,
               min(frame_idx) AS lo, max(frame_idx) AS hi
        FROM tracks GROUP BY 1, 2, 3)
  GROUP BY 1, 2
) d USING (camera_id, video_path)
JOIN (
  SELECT camera_id, video_path, CAST(sum(k - 1) AS BIGINT) AS same_time_pairs
  FROM (SELECT camera_id, video_path, track_id, time_sec, count(DISTINCT frame_idx) AS k
        FROM tracks GROUP BY 1, 2, 3, 4)
  GROUP BY 1, 2
) q USING (camera_id, video_path)
