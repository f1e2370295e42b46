-- uses: readings_in_stored_types
SELECT * EXCLUDE (batch_id) RENAME (row_id AS id) FROM readings_in_stored_types
