-- uses: archived as readings, timed
WITH repeats AS (
    SELECT min(row_id) AS row_id, count(*) AS copies, count(DISTINCT batch_id) AS batches,
           count(DISTINCT [UNPACK(COLUMNS('_m..$|^(humidity|light|sound|air_pressure|l.*itude)$'))]) AS variants
    FROM timed GROUP BY reading_time, station_name
)
SELECT * EXCLUDE (arrival, batch) FROM timed JOIN repeats USING (row_id)
