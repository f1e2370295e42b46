-- uses: daily
WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY reading_day ORDER BY index_mean DESC, station_name))::INT AS day_rank
    FROM daily WHERE hours >= 6
)
SELECT today.reading_day, today.day_rank, today.station_name, today.index_mean, today.readings,
       yesterday.day_rank AS previous_rank
FROM ranked AS today
LEFT JOIN ranked AS yesterday ON yesterday.station_name = today.station_name
    AND yesterday.reading_day = today.reading_day - 1
WHERE today.day_rank <= 10
