WITH observed AS (
    SELECT row_no, station_name, name, value::DOUBLE AS value,
           list_position(['pm2', 'pm10', 'no2', 'so2', 'co', 'temperature', 'humidity', 'air_pressure'], name) AS place
    FROM (SELECT row_number() OVER (ORDER BY curated_store) AS row_no, * FROM curated_store)
    UNPIVOT INCLUDE NULLS (value FOR name IN (pm2, pm10, no2, so2, co, temperature, humidity, air_pressure))
), pairs AS (
    SELECT a.station_name, a.name AS measure_a, b.name AS measure_b,
           if(a.value * b.value <> 0, a.value, NULL) AS x, if(a.value * b.value <> 0, b.value, NULL) AS y
    FROM observed AS a JOIN observed AS b ON a.row_no = b.row_no AND a.place < b.place
)
SELECT station_name, measure_a, measure_b, count(x) AS readings,
       CASE WHEN count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs GROUP BY ALL
