SELECT * FROM curated_store ORDER BY last_updated_datetime DESC, COLUMNS(* EXCLUDE (last_updated_datetime)) LIMIT 5
