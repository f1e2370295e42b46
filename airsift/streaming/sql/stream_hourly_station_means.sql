-- uses: payload_fields as fields, decoded as readings, sound
SELECT *, (pm2 * 0.05 + pm10 * 0.025 + no2 * 0.015 + so2 * 0.05 + co * 0.05) * 10 AS hourly_score
FROM (
    SELECT station_name, date_trunc('hour', reading_time) AS hour_start, count(*) AS readings,
           avg(nullif(COLUMNS('^(pm2|pm10|no2|so2|co)$'), 0))
    FROM sound GROUP BY ALL
)
