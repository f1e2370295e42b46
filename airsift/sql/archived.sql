-- uses: archived_numbers
-- The archive's readings, with null for NaN.
SELECT row_id, batch_id, row_id AS arrival, batch_id AS batch, station_name, lastupdatedatetime,
       numbers.* EXCLUDE (row_id)
FROM wire_readings
JOIN (SELECT row_id, nullif(COLUMNS(* EXCLUDE (row_id)), 'NaN'::DOUBLE) FROM archived_numbers) AS numbers USING (row_id)
