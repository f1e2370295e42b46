-- uses: as_raw
-- `readings` with their midpoints, whether they are their batch's first of the key, and whether they fit the raw table.
WITH stored AS (
    SELECT arrival, batch, list_count([UNPACK(COLUMNS('_m..$|^(humidity|light|sound|air_pressure|l.*itude)$'))])
           AS numbers
    FROM as_raw
), counted AS (
    SELECT *, list_count([UNPACK(COLUMNS('_m..$|^(humidity|light|sound|air_pressure|l.*itude)$'))]) AS numbers
    FROM timed
)
SELECT counted.* EXCLUDE (numbers),
       arrival = min(arrival) OVER (PARTITION BY batch, reading_time, station_name) AS is_first,
       coalesce(length(station_name) <= 100, false) AND counted.numbers = stored.numbers AS fits_raw,
       TRY_CAST(((pm2_max + pm2_min) / 2)::VARCHAR AS DECIMAL(18, 2))::DOUBLE AS pm2,
       TRY_CAST(((pm10_max + pm10_min) / 2)::VARCHAR AS DECIMAL(18, 2))::DOUBLE AS pm10,
       TRY_CAST(((no2_max + no2_min) / 2)::VARCHAR AS DECIMAL(18, 2))::DOUBLE AS no2,
       TRY_CAST(((so2_max + so2_min) / 2)::VARCHAR AS DECIMAL(18, 2))::DOUBLE AS so2,
       TRY_CAST(((co_max + co_min) / 2)::VARCHAR AS DECIMAL(18, 2))::DOUBLE AS co,
       TRY_CAST(((temprature_max + temprature_min) / 2)::VARCHAR AS DECIMAL(18, 2))::DOUBLE AS temperature
FROM counted JOIN stored USING (arrival, batch)
