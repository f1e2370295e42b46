-- uses: archived as readings, screened
SELECT batch_id, count(*) AS received, count(*) FILTER (is_first) AS kept FROM screened GROUP BY ALL
