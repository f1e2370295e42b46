-- Each station's hourly mean of the index.
SELECT station_name, date_trunc('hour', last_updated_datetime) AS hour_start,
       sum(air_index)::DOUBLE / count(*) AS index_mean
FROM curated_store WHERE air_index IS NOT NULL GROUP BY ALL
