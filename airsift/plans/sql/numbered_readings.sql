-- uses: archived as readings, accepted
SELECT row_number() OVER (ORDER BY batch_id, row_id) AS id, row_id, batch_id FROM accepted
