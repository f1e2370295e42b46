SELECT CASE WHEN lastupdatedatetime < TIMESTAMP '2024-03-01' THEN 'archive' ELSE 'live' END AS place,
       lastupdatedatetime::DATE AS reading_day, count(*) AS row_count, count(DISTINCT station_name) AS stations,
       min(id) AS first_id, max(id) AS last_id, sum(pm2_max)::DECIMAL(28, 2) AS pm2_max_sum
FROM raw_store GROUP BY ALL
