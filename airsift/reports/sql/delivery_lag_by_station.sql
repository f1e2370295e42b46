-- uses: payload_fields as fields, decoded as readings, timed
SELECT station_name, count(*) AS messages, count(*) FILTER (lag < 0) AS early_count,
       count(*) FILTER (lag > 3600) AS over_hour_count,
       list(lag ORDER BY lag)[(50 * count(*) + 99) // 100] AS p50_seconds,
       list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_seconds, max(lag) AS max_seconds
FROM (SELECT station_name, date_diff('second', reading_time, date_trunc('second', broker_time)) AS lag FROM timed)
WHERE station_name IS NOT NULL AND lag IS NOT NULL GROUP BY station_name
