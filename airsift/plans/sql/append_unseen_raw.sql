-- uses: archived as readings, sound
SELECT arrival AS row_id, (SELECT coalesce(max(id), 0) FROM raw_store) + row_number() OVER (ORDER BY arrival) AS id,
       * EXCLUDE (arrival, batch)
FROM as_raw ANTI JOIN raw_store USING (lastupdatedatetime, station_name)
WHERE arrival IN (SELECT min(arrival) FROM sound GROUP BY reading_time, station_name)
