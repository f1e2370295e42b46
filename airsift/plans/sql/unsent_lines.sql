-- uses: unsent
SELECT source_id, row_no, line_text FROM unsent
