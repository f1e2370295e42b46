-- Per scope of `accepted` and measure: its values by kind, and the exact mean of the non-zero ones.
SELECT scope, measure_name, count(*) - count(value) AS missing_count, count(*) FILTER (value = 0) AS zero_count,
       count(*) FILTER (value <> 0) AS used_count,
       coalesce(sum(value::VARCHAR::DECIMAL(38, 20))::VARCHAR::DOUBLE / nullif(used_count, 0), 0) AS fill_value
FROM (SELECT scope, pm2, pm10, no2, so2, co, temperature, humidity, air_pressure FROM accepted)
UNPIVOT INCLUDE NULLS (value FOR measure_name IN (COLUMNS(* EXCLUDE (scope))))
GROUP BY scope, measure_name
