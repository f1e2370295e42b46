SELECT station_name, hour_start,
       (count(pm2) OVER past_day)::INT AS pm2_hours, CASE WHEN pm2_hours >= 18
           THEN avg(pm2) OVER past_day END AS pm2_24h,
       (count(pm10) OVER past_day)::INT AS pm10_hours, CASE WHEN pm10_hours >= 18
           THEN avg(pm10) OVER past_day END AS pm10_24h
FROM (
    SELECT station_name, date_trunc('hour', last_updated_datetime) AS hour_start, avg(pm2) AS pm2, avg(pm10) AS pm10
    FROM curated_store GROUP BY ALL
)
WINDOW past_day AS (PARTITION BY station_name ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING)
