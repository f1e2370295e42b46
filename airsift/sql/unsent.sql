-- The lines of known files from their saved position on.
SELECT source_id, row_no, line_text, (row_no - coalesce(last_row, 0)) // 100 AS chunk_no
FROM feed_lines JOIN feed_files USING (source_id) LEFT JOIN feed_offsets USING (source_id)
WHERE row_no >= coalesce(last_row, 0)
