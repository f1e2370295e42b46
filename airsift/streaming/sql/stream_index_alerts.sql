-- uses: archived as readings, sound
WITH taken AS (
    SELECT row_id, station_name, reading_time,
           round((pm2 * 0.05::DOUBLE + pm10 * 0.025::DOUBLE + no2 * 0.015::DOUBLE + so2 * 0.05::DOUBLE
                  + co * 0.05::DOUBLE) * 10)::INT AS air_index
    FROM sound WHERE air_index IS NOT NULL
    QUALIFY coalesce(reading_time > max(reading_time) OVER (
        PARTITION BY station_name ORDER BY batch_id, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
), changes AS (
    SELECT *, air_index >= 120 AS raised FROM taken WHERE air_index >= 120 OR air_index < 100
    QUALIFY raised <> lag(raised, 1, false) OVER (PARTITION BY station_name ORDER BY reading_time)
)
SELECT row_id, station_name,
       count(*) FILTER (raised) OVER (PARTITION BY station_name ORDER BY reading_time) AS alert_no,
       if(raised, 'raised', 'cleared') AS transition, reading_time, air_index
FROM changes
