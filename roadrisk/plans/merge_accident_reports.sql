WITH log AS (
  SELECT DISTINCT *, coalesce(accident_time_sec >= 0, false) AS timed FROM accidents
), stepped AS (
  SELECT *, CAST(accident_time_sec - lag(accident_time_sec) OVER o > 30 AS INTEGER) AS fresh FROM log WHERE timed
  WINDOW o AS (PARTITION BY camera_id, video_path ORDER BY accident_time_sec, accident_id)
), grouped AS (
  SELECT *, 'at ' || sum(coalesce(fresh, 0)) OVER (
    PARTITION BY camera_id, video_path ORDER BY accident_time_sec, accident_id) AS event FROM stepped
  UNION ALL BY NAME SELECT *, 'id ' || accident_id AS event FROM log WHERE NOT timed
), graded AS (
  SELECT *, list_position(['low', 'medium', 'high'], lower(regexp_replace(severity, '^\s+|\s+$', '', 'g'))) AS grade
  FROM grouped
)
SELECT min(accident_id) AS accident_id, camera_id, video_path, min(accident_time_sec) AS accident_time_sec,
       ['low', 'medium', 'high'][max(grade)] AS severity,
       arg_min(description, accident_id) FILTER (description IS NOT NULL) AS description,
       min(reported_at) AS first_reported_at, list_sort(list(DISTINCT accident_id)) AS report_ids
FROM graded GROUP BY camera_id, video_path, event
