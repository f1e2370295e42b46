-- uses: archived as readings, sound
SELECT station_name, measure_name, latest_value, reading_time, row_id
FROM sound UNPIVOT (latest_value FOR measure_name IN (pm2, pm10, no2, so2, co, temperature, humidity, air_pressure))
QUALIFY row_number() OVER (PARTITION BY station_name, measure_name ORDER BY reading_time DESC, row_id) = 1
