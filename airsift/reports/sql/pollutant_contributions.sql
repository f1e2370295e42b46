WITH complete AS (
    SELECT station_name, date_trunc('month', last_updated_datetime)::DATE AS month_start,
           ['pm2', 'pm10', 'no2', 'so2', 'co'] AS names,
           [0.5 * pm2, 0.25 * pm10, 0.15 * no2, 0.5 * so2, 0.5 * co] AS terms
    FROM curated_store WHERE list_count(terms) = 5
)
SELECT station_name, month_start, pollutant, avg(points) AS mean_points,
       sum(points) / nullif(sum(list_sum(terms)), 0) AS points_share,
       count(*) FILTER (pollutant = names[list_position(terms, list_max(terms))]) AS leading_rows
FROM (SELECT *, unnest(names) AS pollutant, unnest(terms) AS points FROM complete) GROUP BY ALL
