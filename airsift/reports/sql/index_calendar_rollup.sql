SELECT station_name, coalesce(day_label, month_label, 'all') AS period_label,
       CASE WHEN day_label IS NOT NULL THEN 'day' WHEN month_label IS NOT NULL THEN 'month' ELSE 'all' END AS grain,
       count(*) AS readings, count(DISTINCT station_name) AS stations, avg(air_index) AS index_mean,
       max(air_index) AS index_max
FROM (
    SELECT *, strftime(last_updated_datetime, '%Y-%m-%d') AS day_label,
           strftime(last_updated_datetime, '%Y-%m') AS month_label
    FROM curated_store WHERE air_index IS NOT NULL
)
GROUP BY ROLLUP (station_name), GROUPING SETS ((day_label), (month_label), ()) HAVING count(*) > 0
