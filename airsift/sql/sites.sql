-- uses: located
-- Each station's most frequent usable position.
SELECT station_name, latitude, longitude, count(*) OVER (PARTITION BY station_name) AS positions
FROM located GROUP BY station_name, latitude, longitude
QUALIFY row_number() OVER (PARTITION BY station_name ORDER BY count(*) DESC, latitude, longitude) = 1
