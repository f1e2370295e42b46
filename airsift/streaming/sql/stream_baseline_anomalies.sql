-- uses: payload_fields as fields, decoded as readings, sound
WITH baselines AS (
    SELECT station_name, pollutant, list(value ORDER BY value)[(99 * count(*) + 99) // 100]::DECIMAL(8, 2) AS baseline
    FROM curated_store UNPIVOT (value FOR pollutant IN (pm2, pm10, no2, so2, co))
    WHERE value <> 0 GROUP BY station_name, pollutant HAVING count(*) >= 20
)
SELECT msg_offset, pollutant, station_name, reading_time, value::VARCHAR::DECIMAL(8, 2) AS observed, baseline
FROM (FROM sound UNPIVOT (value FOR pollutant IN (pm2, pm10, no2, so2, co))) JOIN baselines
    USING (station_name, pollutant)
WHERE observed > baseline
