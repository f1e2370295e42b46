-- uses: unfilled_measures
SELECT row_id, batch_id, measure_name, value
FROM unfilled_measures
UNPIVOT (value FOR measure_name IN (pm2, pm10, no2, so2, co, temperature, humidity, air_pressure))
WHERE value <> 0
