WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_name ORDER BY last_updated_datetime DESC, air_index DESC NULLS LAST,
        latitude, longitude, pm2, pm10, no2, so2, co, temperature, humidity, air_pressure
    ) AS place FROM curated_store
)
SELECT *, air_index::BIGINT - previous_index AS index_change
FROM (
    SELECT * EXCLUDE (place), (
        SELECT arg_min_null(air_index, place) FROM ranked
        WHERE station_name = newest.station_name AND last_updated_datetime
              BETWEEN newest.last_updated_datetime - INTERVAL 25 HOUR
                  AND newest.last_updated_datetime - INTERVAL 24 HOUR
    ) AS previous_index
    FROM ranked AS newest WHERE place = 1
)
