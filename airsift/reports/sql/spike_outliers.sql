-- uses: raw_pollutants
WITH midpoints AS (
    SELECT id, pollutant, station_name, ((high + low) * 0.5)::DECIMAL(10, 3) AS midpoint FROM raw_pollutants
    WHERE midpoint <> 0
), medians AS (
    SELECT station_name, pollutant, list(midpoint ORDER BY midpoint)[(count(*) + 1) // 2] AS median_value
    FROM midpoints GROUP BY station_name, pollutant
), deviations AS (
    SELECT station_name, pollutant, median_value,
           list_sort(list(abs(midpoint - median_value)))[(count(*) + 1) // 2]::DECIMAL(10, 3) AS median_deviation
    FROM midpoints JOIN medians USING (station_name, pollutant) GROUP BY station_name, pollutant, median_value
)
SELECT * FROM midpoints JOIN deviations USING (station_name, pollutant)
WHERE median_deviation > 0 AND abs(midpoint - median_value) > 10 * median_deviation
