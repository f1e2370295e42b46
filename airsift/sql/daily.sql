-- Each station's daily mean of the index.
SELECT station_name, last_updated_datetime::DATE AS reading_day, sum(air_index)::DOUBLE / count(*) AS index_mean,
       count(*) AS readings, count(DISTINCT hour(last_updated_datetime)) AS hours
FROM curated_store WHERE air_index IS NOT NULL GROUP BY ALL
