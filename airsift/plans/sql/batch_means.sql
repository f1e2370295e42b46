-- uses: archived as readings, accepted, scope_means
SELECT * FROM (SELECT scope AS batch_id, measure_name, fill_value FROM scope_means)
PIVOT (max(fill_value) AS fill FOR measure_name IN (pm2, pm10, no2, so2, co, temperature, humidity, air_pressure))
