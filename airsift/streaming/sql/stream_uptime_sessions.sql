WITH paused AS (
    SELECT *, last_updated_datetime AS time,
           time > lag(time) OVER (PARTITION BY station_name ORDER BY time) + INTERVAL 2 HOUR AS after_pause
    FROM curated_store
)
SELECT station_name, min(time) AS session_start, max(time) AS session_end, count(*) AS readings,
       max(air_index) AS index_max
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY station_name ORDER BY time) AS session_no FROM paused)
GROUP BY station_name, session_no
