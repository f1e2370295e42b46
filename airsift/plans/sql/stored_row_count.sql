SELECT 'curated_store' AS item, count(*) AS row_count FROM curated_store
