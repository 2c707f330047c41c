, seen AS (
  SELECT DISTINCT k.camera_id, k.video_path, k.frame_idx, k.track_id, k.area,
         greatest(k.x_center - k.width / 2, c.x_min) AS x1, least(k.x_center + k.width / 2, c.x_max) AS x2,
         greatest(k.y_center - k.height / 2, c.y_min) AS y1, least(k.y_center + k.height / 2, c.y_max) AS y2,
         coalesce(k.width > 0 AND k.height > 0, false) AS sized
  FROM kept k JOIN cal c USING (camera_id)
), edges AS (
  SELECT camera_id, video_path, frame_idx, x1 AS x FROM seen WHERE sized
  UNION SELECT camera_id, video_path, frame_idx, x2 FROM seen WHERE sized
), strips AS (
  SELECT *, lead(x) OVER (PARTITION BY camera_id, video_path, frame_idx ORDER BY x) AS x_next FROM edges
), inside AS (
  SELECT s.camera_id, s.video_path, s.frame_idx, s.x, s.x_next, b.y1, b.y2,
         max(b.y2) OVER (PARTITION BY s.camera_id, s.video_path, s.frame_idx, s.x ORDER BY b.y1, b.y2, b.track_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM strips s JOIN seen b ON b.camera_id = s.camera_id AND b.video_path = s.video_path
    AND b.frame_idx = s.frame_idx AND b.sized AND b.x1 <= s.x AND b.x2 >= s.x_next
), covered AS (
  SELECT camera_id, video_path, frame_idx,
         sum((x_next - x) * greatest(0, y2 - greatest(y1, coalesce(reached, y1)))) AS pixels
  FROM inside GROUP BY ALL
)
SELECT camera_id, video_path, frame_idx, count(DISTINCT track_id) AS vehicles,
       coalesce(any_value(pixels), 0) / any_value(area) AS coverage
FROM seen LEFT JOIN covered USING (camera_id, video_path, frame_idx)
GROUP BY camera_id, video_path, frame_idx
