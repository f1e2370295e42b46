WITH raw_keys AS (
    SELECT station_name, lastupdatedatetime AS reading_time, count(*) AS n, min(id) AS first_id
    FROM raw_store WHERE reading_time IS NOT NULL AND lattitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
), curated_keys AS (
    SELECT station_name, last_updated_datetime AS reading_time, count(*) AS n FROM curated_store GROUP BY ALL
)
SELECT station_name, reading_time, coalesce(raw_keys.n, 0) AS raw_rows, coalesce(curated_keys.n, 0) AS curated_rows,
       CASE WHEN curated_rows = 0 THEN 'only_raw'
            WHEN raw_rows = 0 THEN 'only_curated'
            ELSE 'count_differs' END AS finding,
       first_id
FROM raw_keys FULL JOIN curated_keys USING (station_name, reading_time) WHERE raw_rows <> curated_rows
