-- uses: check_store_constraints, screened
SELECT row_id, column_name, problem FROM check_store_constraints
WHERE store_name = 'raw' AND row_id IN (SELECT row_id FROM screened WHERE is_first)
