-- uses: unsent
-- Each file's positions when the feeder stops before saving its last chunk, and the size of that chunk.
SELECT source_id, coalesce(last_row, 0) AS start_row,
       coalesce(max(row_no) FILTER (NOT in_last_chunk) + 1, start_row) AS resume_row,
       coalesce(max(row_no) + 1, start_row) AS final_row, count(row_no) AS rows_delivered,
       count(*) FILTER (in_last_chunk) AS last_chunk_rows
FROM feed_files LEFT JOIN feed_offsets USING (source_id)
LEFT JOIN (SELECT *, chunk_no = max(chunk_no) OVER (PARTITION BY source_id) AS in_last_chunk FROM unsent)
    USING (source_id)
GROUP BY source_id, last_row
