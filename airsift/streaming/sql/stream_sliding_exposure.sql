SELECT station_name, window_start, window_start + INTERVAL 8 HOUR AS window_end, count(*) AS readings,
       avg(co) AS co_mean, avg(air_index) AS index_mean, max(air_index) AS index_max
FROM (
    SELECT *, date_trunc('hour', last_updated_datetime) - to_hours(unnest(range(8))) AS window_start FROM curated_store
)
WHERE hour(window_start) IN (SELECT unnest(range(0, 24, 2)))
GROUP BY ALL
