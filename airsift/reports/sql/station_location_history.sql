-- uses: located
WITH positions AS (
    SELECT station_name, last_updated_datetime AS time, latitude, longitude FROM located
    QUALIFY row_number() OVER (PARTITION BY station_name, time ORDER BY latitude, longitude) = 1
)
SELECT station_name, min(time) AS valid_from,
       lead(min(time)) OVER (PARTITION BY station_name ORDER BY min(time)) AS valid_to,
       latitude, longitude, count(*) AS readings
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_name ORDER BY time)
              - row_number() OVER (PARTITION BY station_name, latitude, longitude ORDER BY time) AS stay
    FROM positions
) GROUP BY station_name, latitude, longitude, stay
