-- uses: line_fields as fields, decoded as readings, accepted, curated
SELECT batch[1] AS source_id, arrival AS row_no, * EXCLUDE (arrival, batch) FROM curated
