-- uses: archived as readings, first_sound_by_station as accepted, scored
SELECT row_id, station_name, reading_time, pm2, pm10, no2, so2, co, temperature, humidity, air_pressure, filled_count,
       air_index
FROM scored
