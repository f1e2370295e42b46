-- uses: archived as readings, timed
SELECT station_name, reading_time::DATE AS reading_day, count(*) AS readings,
       count(*) - count(DISTINCT reading_time) AS repeats,
       count(*) FILTER (list_count([pm2_max, pm2_min, pm10_max, pm10_min, no2_max, no2_min, so2_max, so2_min, co_max,
                                    co_min]) < 10) AS incomplete,
       count(*) FILTER (0 IN (abs(pm2_max) + abs(pm2_min), abs(pm10_max) + abs(pm10_min), abs(no2_max) + abs(no2_min),
                              abs(so2_max) + abs(so2_min), abs(co_max) + abs(co_min))) AS zeroed,
       count(*) FILTER (no_max < no_min OR no2_max < no2_min OR ozone_max < ozone_min OR pm10_max < pm10_min
                        OR pm2_max < pm2_min OR so2_max < so2_min OR co_max < co_min OR co2_max < co2_min
                        OR temprature_max < temprature_min OR uv_max < uv_min) AS swapped,
       count(*) FILTER (lattitude IS NULL OR longitude IS NULL OR abs(lattitude) > 90 OR abs(longitude) > 180
                        OR (lattitude = 0 AND longitude = 0)) AS unlocated
FROM timed WHERE station_name IS NOT NULL AND reading_time IS NOT NULL GROUP BY ALL
