-- uses: sound
-- The first sound reading of each time and station, with the station as the scope of the means.
SELECT *, station_name AS scope FROM sound QUALIFY row_id = min(row_id) OVER (PARTITION BY reading_time, station_name)
