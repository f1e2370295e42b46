-- uses: archived as readings, accepted
SELECT * RENAME (arrival AS row_id, batch AS batch_id) FROM as_raw WHERE arrival IN (SELECT arrival FROM accepted)
