-- uses: located
SELECT last_updated_datetime::DATE AS reading_day, floor(latitude * 20)::INT AS cell_y,
       floor(longitude * 20)::INT AS cell_x,
       count(*) AS readings, count(DISTINCT station_name) AS stations, avg(air_index) AS index_mean,
       max(air_index) AS index_max
FROM located WHERE air_index IS NOT NULL GROUP BY ALL
