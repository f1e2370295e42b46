SELECT * EXCLUDE (times), (sum(times) OVER same_key)::BIGINT AS copies, count(*) OVER same_key AS variants
FROM (SELECT *, count(*) AS times FROM curated_store GROUP BY ALL)
WINDOW same_key AS (PARTITION BY last_updated_datetime, station_name)
QUALIFY row_number() OVER (
    same_key ORDER BY times DESC, latitude DESC, longitude DESC, pm2 DESC, pm10 DESC, no2 DESC, so2 DESC, co DESC,
    temperature DESC, humidity DESC, air_pressure DESC, air_index DESC
) = 1
