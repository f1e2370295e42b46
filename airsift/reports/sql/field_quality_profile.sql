-- uses: archived_numbers
SELECT column_name, count(*) - count(value) AS null_count, count(*) FILTER (isnan(value)) AS nan_count,
       count(*) FILTER (isinf(value)) AS infinite_count, count(*) FILTER (finite = 0) AS zero_count,
       count(*) FILTER (finite < 0) AS negative_count, count(*) FILTER (finite > 0) AS positive_count,
       min(finite) AS min_value, median(finite) AS median_value, favg(finite) AS mean_value, max(finite) AS max_value
FROM (
    SELECT *, CASE WHEN isfinite(value) THEN value END AS finite
    FROM (SELECT * EXCLUDE (row_id) FROM archived_numbers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
) GROUP BY ALL
