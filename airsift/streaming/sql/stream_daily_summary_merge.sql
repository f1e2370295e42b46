-- uses: archived as readings, accepted, curated
SELECT station_name, last_updated_datetime::DATE AS reading_day, count(*) - count(arrival) AS stored_rows,
       count(arrival) AS streamed_rows, sum(air_index)::BIGINT AS index_sum, max(air_index) AS index_max
FROM (FROM curated_store UNION ALL BY NAME FROM curated) WHERE air_index IS NOT NULL GROUP BY ALL
