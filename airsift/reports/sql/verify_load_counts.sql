SELECT 'feed_' || source_id AS item, count(row_no) AS row_count,
       count(*) FILTER (row_no >= coalesce(last_row, 0)) AS unsent_rows
FROM feed_files LEFT JOIN feed_offsets USING (source_id) LEFT JOIN feed_lines USING (source_id) GROUP BY ALL
UNION ALL SELECT 'raw_store', count(*), NULL FROM raw_store
UNION ALL SELECT 'curated_store', count(*), NULL FROM curated_store
