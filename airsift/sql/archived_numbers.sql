-- The archive's numbers. They pass through text, because DuckDB may conclude from Parquet statistics that none is NaN.
SELECT row_id, COLUMNS(* EXCLUDE (row_id, batch_id, station_name, lastupdatedatetime))::VARCHAR::DOUBLE
FROM wire_readings
