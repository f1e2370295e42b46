SELECT station_name, last_updated_datetime::DATE AS reading_day, count(*) AS readings,
       count(DISTINCT hour(last_updated_datetime))::INT AS hours_covered,
       avg(COLUMNS('^(pm2|pm10|no2|so2|co|temperature|humidity|air_pressure)$')),
       avg(air_index) AS index_mean, min(air_index) AS index_min, median(air_index::DOUBLE) AS index_median,
       max(air_index) AS index_max,
       first(last_updated_datetime ORDER BY air_index DESC, last_updated_datetime)
           FILTER (air_index IS NOT NULL) AS peak_time
FROM curated_store GROUP BY ALL
