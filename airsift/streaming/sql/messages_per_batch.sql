-- uses: payload_fields as fields, decoded as readings, screened
-- The columns of the consumer's metrics that do not vary between runs.
SELECT batch_id, count(*) AS received, count(*) FILTER (is_first) AS kept FROM screened GROUP BY ALL
