-- uses: archived as readings, as_raw
WITH sent AS (
    FROM (SELECT arrival, COLUMNS('_m..$|^(humidity|light|sound|air_pressure|l.*itude)$') FROM readings)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (arrival))))
), stored AS (
    FROM (SELECT * EXCLUDE (batch, station_name, lastupdatedatetime) FROM as_raw)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (arrival))))
), for_curated AS (
    FROM (
        SELECT row_id, lattitude AS latitude, longitude, (pm2_max + pm2_min) / 2 AS pm2,
               (pm10_max + pm10_min) / 2 AS pm10,
               (no2_max + no2_min) / 2 AS no2, (so2_max + so2_min) / 2 AS so2, (co_max + co_min) / 2 AS co,
               (temprature_max + temprature_min) / 2 AS temperature, humidity, air_pressure
        FROM readings
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT arrival AS row_id, 'raw' AS store_name, column_name, 'overflow' AS problem
FROM sent ANTI JOIN stored USING (arrival, column_name)
UNION ALL
SELECT row_id, unnest(['raw', 'curated']), 'station_name', if(station_name IS NULL, 'missing', 'too_long')
FROM readings WHERE station_name IS NULL OR length(station_name) > 100
UNION ALL
SELECT row_id, 'curated', 'last_updated_datetime', 'missing' FROM timed WHERE reading_time IS NULL
UNION ALL
SELECT row_id, 'curated', column_name, 'missing' FROM for_curated WHERE column_name LIKE '%itude' AND value IS NULL
UNION ALL
SELECT row_id, 'curated', column_name, 'overflow' FROM for_curated
WHERE NOT isnan(value) AND CASE
    WHEN column_name LIKE '%itude' THEN TRY_CAST(value::VARCHAR AS DECIMAL(10, 7)) IS NULL
    WHEN column_name IN ('temperature', 'humidity') THEN TRY_CAST(value::VARCHAR AS DECIMAL(5, 2)) IS NULL
    WHEN column_name = 'air_pressure' THEN TRY_CAST(value::VARCHAR AS DECIMAL(7, 2)) IS NULL
    WHEN column_name = 'co' THEN TRY_CAST(value::VARCHAR AS DECIMAL(8, 2)) IS NULL
    ELSE TRY_CAST(value::VARCHAR AS DECIMAL(6, 2)) IS NULL END
