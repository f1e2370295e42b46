-- uses: archived as readings, accepted, curated
SELECT * RENAME (arrival AS row_id, batch AS batch_id) FROM curated
