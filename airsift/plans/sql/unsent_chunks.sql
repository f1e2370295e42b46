-- uses: unsent
SELECT source_id, row_no, chunk_no FROM unsent
