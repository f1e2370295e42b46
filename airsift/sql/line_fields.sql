-- uses: line_cells
-- Each line's cells as texts and as numbers, by key. A hundred consecutive rows of a file are a batch.
SELECT source_id, row_no, row_no AS arrival, [source_id, row_no // 100] AS batch,
       map_from_entries(list((wire_key, cell))) AS texts, map_from_entries(list((wire_key, number))) AS numbers
FROM line_cells GROUP BY source_id, row_no
