-- uses: archived as readings, accepted, scope_means
SELECT * RENAME (scope AS batch_id) FROM scope_means
