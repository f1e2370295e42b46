-- uses: sites, daily
WITH grid_rows AS (
    SELECT *, (latitude * 50)::INT + unnest(range(-4, 5)) AS grid_y FROM sites
), grid_points AS (
    SELECT *, unnest(if(abs(latitude) < 70 AND abs(longitude) < 179,
                        range((longitude * 50)::INT - 9, (longitude * 50)::INT + 10), range(-9000, 9000))) AS grid_x
    FROM grid_rows WHERE abs(grid_y) < 4500
), weighted AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1,
               pow(sin(radians(grid_y / 50 - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(grid_y / 50)) * pow(sin(radians(grid_x / 50 - longitude) / 2), 2)
           ))) AS km, 1 / pow(greatest(km, 0.1), 2) AS weight
    FROM grid_points WHERE km <= 5
)
SELECT reading_day, grid_y::INT AS grid_y, grid_x::INT AS grid_x, count(*) AS stations,
       sum(weight * index_mean) / sum(weight) AS index_estimate
FROM weighted JOIN daily USING (station_name) GROUP BY ALL
