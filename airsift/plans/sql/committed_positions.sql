-- uses: unsent
SELECT source_id, coalesce(max(row_no) + 1, max(last_row), 0) AS last_row
FROM feed_files LEFT JOIN feed_offsets USING (source_id) LEFT JOIN unsent USING (source_id) GROUP BY source_id
