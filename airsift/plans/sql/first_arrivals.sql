-- uses: archived as readings, timed
SELECT * EXCLUDE (arrival, batch, reading_time) REPLACE (reading_time AS lastupdatedatetime)
FROM timed QUALIFY arrival = min(arrival) OVER (PARTITION BY batch, reading_time, station_name)
