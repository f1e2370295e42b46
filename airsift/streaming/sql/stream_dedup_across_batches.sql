-- uses: payload_fields as fields, decoded as readings, sound
SELECT station_name, reading_time, msg_offset, batch_id, pm2, pm10, no2, so2, co, temperature, humidity, air_pressure
FROM sound QUALIFY row_number() OVER (PARTITION BY station_name, reading_time ORDER BY batch_id, msg_offset) = 1
