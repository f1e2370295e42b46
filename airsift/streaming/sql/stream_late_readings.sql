-- uses: archived as readings, timed
SELECT *, date_diff('minute', reading_time, newest_seen) AS minutes_behind
FROM (
    SELECT row_id, batch_id, station_name, reading_time, max(reading_time) OVER (
        PARTITION BY station_name ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_seen
    FROM timed WHERE station_name IS NOT NULL
) WHERE minutes_behind > 60
