, arrived AS (
  SELECT DISTINCT CAST(date_trunc('month', v.ingested_at) AS DATE) AS month, v.video_path
  FROM videos v WHERE v.video_path IN (SELECT video_path FROM tracks)
), months AS (
  SELECT month, row_number() OVER (ORDER BY month DESC) > 3 AS expired FROM (SELECT DISTINCT month FROM arrived)
)
SELECT m.month,
       (SELECT count(DISTINCT video_path) FROM arrived a WHERE a.month <= m.month) AS videos,
       m.expired,
       CASE WHEN NOT m.expired THEN (SELECT count(*) FROM timeseries t JOIN arrived a USING (video_path)
                                     WHERE a.month <= m.month) END AS windows
FROM months m
