, seen AS (
  SELECT DISTINCT camera_id, video_path, frame_idx, time_sec, track_id, x_center, y_center, width, height FROM kept
), moving AS (
  SELECT *, last_value(time_sec) OVER earlier AS t0, last_value(y_center) OVER earlier AS y0 FROM seen
  WINDOW earlier AS (PARTITION BY camera_id, video_path, track_id ORDER BY frame_idx
                     RANGE BETWEEN UNBOUNDED PRECEDING AND 5 PRECEDING)
), fast AS (
  SELECT *, (y_center - y0) / (time_sec - t0) AS v FROM moving WHERE time_sec > t0 AND width > 0 AND height > 0
), conflicts AS (
  SELECT a.camera_id, a.video_path, a.frame_idx, least(a.track_id, b.track_id) AS track_id_1,
         greatest(a.track_id, b.track_id) AS track_id_2,
         ((b.y_center - b.height / 2) - (a.y_center + a.height / 2)) / (a.v - b.v) AS ttc
  FROM fast a JOIN fast b ON a.camera_id = b.camera_id AND a.video_path = b.video_path AND a.frame_idx = b.frame_idx
  WHERE a.y_center < b.y_center AND abs(a.x_center - b.x_center) < (a.width + b.width) / 2 AND a.v > b.v
    AND (b.y_center - b.height / 2) - (a.y_center + a.height / 2) > 0
)
SELECT camera_id, video_path, track_id_1, track_id_2, count(*) AS conflict_frames, min(ttc) AS min_ttc_sec,
       arg_min(frame_idx, {'ttc': ttc, 'frame_idx': frame_idx}) AS frame_idx
FROM conflicts WHERE ttc <= 1.5 GROUP BY camera_id, video_path, track_id_1, track_id_2
