SELECT camera_id,
       CAST(5 * floor(coalesce(flow_count, 0) / 5) AS BIGINT) AS flow_from,
       count(*) AS windows,
       avg(speed_mean_kmh) AS mean_speed_kmh,
       avg(occupancy_mean) AS mean_occupancy
FROM (SELECT DISTINCT * FROM window_indicators)
GROUP BY ALL
