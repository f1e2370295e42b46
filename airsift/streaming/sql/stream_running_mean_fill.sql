-- uses: archived as readings, accepted
WITH filled AS (
    SELECT row_id, batch_id, pollutant, value IS NULL AS was_missing, coalesce(
        value,
        (sum(value::VARCHAR::DECIMAL(18, 2)) OVER so_far)::VARCHAR::DOUBLE
            / nullif(count(nullif(value, 0)) OVER so_far, 0),
        0
    ) AS amount
    FROM accepted UNPIVOT INCLUDE NULLS (value FOR pollutant IN (pm2, pm10, no2, so2, co))
    WINDOW so_far AS (PARTITION BY pollutant ORDER BY batch_id)
)
SELECT row_id, batch_id, v['pm2'] AS pm2, v['pm10'] AS pm10, v['no2'] AS no2, v['so2'] AS so2, v['co'] AS co,
       filled_count,
       round((pm2 * 0.05::DOUBLE + pm10 * 0.025::DOUBLE + no2 * 0.015::DOUBLE + so2 * 0.05::DOUBLE
              + co * 0.05::DOUBLE) * 10)::INT AS air_index
FROM (
    SELECT row_id, batch_id, map_from_entries(list((pollutant, amount))) AS v,
           sum(was_missing::INT)::INT AS filled_count
    FROM filled GROUP BY ALL
)
