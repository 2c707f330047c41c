WITH RECURSIVE ends AS (
  SELECT camera_id, video_path, track_id, min(frame_idx) AS f1, max(frame_idx) AS f2,
         arg_min(x_center, frame_idx) AS x1, arg_max(x_center, frame_idx) AS x2,
         arg_min(y_center, frame_idx) AS y1, arg_max(y_center, frame_idx) AS y2
  FROM tracks GROUP BY ALL
), near AS (
  SELECT a.camera_id, a.video_path, a.track_id AS a, b.track_id AS b,
         sqrt(pow(b.x1 - a.x2 - coalesce((a.x2 - a.x1) / nullif(a.f2 - a.f1, 0), 0) * (b.f1 - a.f2), 2)
            + pow(b.y1 - a.y2 - coalesce((a.y2 - a.y1) / nullif(a.f2 - a.f1, 0), 0) * (b.f1 - a.f2), 2)) AS miss
  FROM ends a JOIN ends b ON a.camera_id = b.camera_id AND a.video_path = b.video_path
    AND b.f1 - a.f2 BETWEEN 1 AND 30
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY camera_id, video_path, a ORDER BY miss, b) AS of_a,
         row_number() OVER (PARTITION BY camera_id, video_path, b ORDER BY miss, a) AS of_b
  FROM near WHERE miss <= 40
), links AS (
  SELECT camera_id, video_path, a, b FROM ranked WHERE of_a = 1 AND of_b = 1
), chains AS (
  SELECT camera_id, video_path, track_id, track_id AS vehicle_id, 1 AS part, NULL::BIGINT AS continues
  FROM ends e WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.camera_id = e.camera_id
                                  AND l.video_path = e.video_path AND l.b = e.track_id)
  UNION ALL
  SELECT l.camera_id, l.video_path, l.b, c.vehicle_id, c.part + 1, l.a
  FROM chains c JOIN links l ON l.camera_id = c.camera_id AND l.video_path = c.video_path AND l.a = c.track_id
)
SELECT * FROM chains
