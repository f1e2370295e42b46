SELECT last_updated_datetime::DATE AS reading_day, count(*) AS row_count, count(DISTINCT station_name) AS stations,
       min(last_updated_datetime) AS first_time, max(last_updated_datetime) AS last_time,
       sum(air_index)::BIGINT AS index_sum, sum(pm2)::DECIMAL(28, 2) AS pm2_sum
FROM curated_store GROUP BY ALL
