-- uses: archived as readings, accepted, scored
SELECT row_id, batch_id, reading_time AS last_updated_datetime, station_name, lattitude AS latitude, longitude,
       pm2, pm10, no2, so2, co, temperature, humidity, air_pressure, filled_count, air_index
FROM scored
