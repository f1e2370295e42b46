-- uses: archived
SELECT * EXCLUDE (arrival, batch) FROM archived
