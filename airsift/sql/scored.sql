-- uses: scope_means
-- `accepted` with its gaps filled, and the air index.
SELECT *, round((pm2 * 0.05::DOUBLE + pm10 * 0.025::DOUBLE + no2 * 0.015::DOUBLE + so2 * 0.05::DOUBLE
                 + co * 0.05::DOUBLE) * 10)::INT AS air_index
FROM (
    SELECT accepted.* REPLACE (
               coalesce(pm2, fill['pm2']) AS pm2, coalesce(pm10, fill['pm10']) AS pm10,
               coalesce(no2, fill['no2']) AS no2,
               coalesce(so2, fill['so2']) AS so2, coalesce(co, fill['co']) AS co,
               coalesce(temperature, fill['temperature']) AS temperature,
               coalesce(humidity, fill['humidity']) AS humidity,
               coalesce(air_pressure, fill['air_pressure']) AS air_pressure),
           (8 - list_count([pm2, pm10, no2, so2, co, temperature, humidity, air_pressure]))::INT AS filled_count
    FROM accepted
    JOIN (SELECT scope, map_from_entries(list((measure_name, fill_value))) AS fill FROM scope_means GROUP BY scope)
    USING (scope)
)
