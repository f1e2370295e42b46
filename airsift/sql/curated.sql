-- uses: scored
-- The scored rows that fit the curated table, in its types.
SELECT * FROM (
    SELECT arrival, batch, reading_time AS last_updated_datetime, station_name,
           TRY_CAST(lattitude::VARCHAR AS DECIMAL(10, 7)) AS latitude,
           TRY_CAST(longitude::VARCHAR AS DECIMAL(10, 7)) AS longitude,
           TRY_CAST(COLUMNS('^(pm2|pm10|no2|so2)$')::VARCHAR AS DECIMAL(6, 2)),
           TRY_CAST(co::VARCHAR AS DECIMAL(8, 2)) AS co,
           TRY_CAST(temperature::VARCHAR AS DECIMAL(5, 2)) AS temperature,
           TRY_CAST(humidity::VARCHAR AS DECIMAL(5, 2)) AS humidity,
           TRY_CAST(air_pressure::VARCHAR AS DECIMAL(7, 2)) AS air_pressure,
           air_index
    FROM scored
) WHERE COLUMNS(*) IS NOT NULL AND length(station_name) <= 100
