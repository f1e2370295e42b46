-- uses: line_fields as fields, decoded as readings, timed
WITH checked AS (
    SELECT line_cells.*, CASE wire_key WHEN 'NAME' THEN length(cell) <= 100
                                       WHEN 'LASTUPDATEDATETIME' THEN reading_time IS NOT NULL
                                       ELSE number IS NOT NULL END AS is_valid
    FROM line_cells JOIN timed USING (source_id, row_no)
)
SELECT source_id, wire_key, in_header, count(row_no) - count(cell) AS blank_cells,
       count(cell) FILTER (NOT is_valid) AS invalid_cells, count(cell) FILTER (is_valid) AS valid_cells,
       count(*) FILTER (is_ragged) AS ragged_lines
FROM (
    SELECT source_id, wire_key, list_contains(cells, wire_key) AS in_header
    FROM split_lines, wire_keys WHERE row_no < 0
)
LEFT JOIN checked USING (source_id, wire_key) GROUP BY ALL
