-- uses: unsent, line_fields as fields, decoded
-- What the feeder's messages decode to. The spelling of the JSON itself is open.
SELECT * EXCLUDE (line_text, arrival, batch) FROM unsent JOIN decoded USING (source_id, row_no)
