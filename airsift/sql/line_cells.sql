-- uses: split_lines, wire_keys
-- Each line's cell for each wire key, null where it is blank, and the number that it spells.
SELECT *, CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
       THEN TRY_CAST(cell AS DOUBLE) END AS number
FROM (
    SELECT source_id, line.row_no, wire_key, len(line.cells) <> len(header.cells) AS is_ragged,
           line.cells[list_position(header.cells, wire_key)] AS written,
           CASE WHEN written NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN written END AS cell
    FROM split_lines AS line JOIN split_lines AS header USING (source_id), wire_keys
    WHERE line.row_no >= 0 AND header.row_no < 0
)
