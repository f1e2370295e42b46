SELECT station_name, isodow(last_updated_datetime) >= 6 AS is_weekend, hour(last_updated_datetime)::INT AS hour_of_day,
       count(*) AS readings, avg(air_index) AS index_mean,
       list(air_index ORDER BY air_index)[(9 * count(*) + 9) // 10] AS index_p90,
       avg(air_index) / nullif(max(station_mean), 0) AS relative_level
FROM (SELECT *, avg(air_index) OVER (PARTITION BY station_name) AS station_mean FROM curated_store)
WHERE air_index IS NOT NULL GROUP BY 1, 2, 3
