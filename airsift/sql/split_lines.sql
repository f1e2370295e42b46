-- Every header, as row -1, and every line of a known file, split into cells.
SELECT source_id, row_no, list_transform(
    regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
) AS cells
FROM (
    SELECT source_id, -1 AS row_no, header_line AS line_text FROM feed_files
    UNION ALL SELECT source_id, row_no, line_text FROM feed_lines SEMI JOIN feed_files USING (source_id)
)
