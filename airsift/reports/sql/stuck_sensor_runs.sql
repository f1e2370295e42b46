-- uses: raw_pollutants
SELECT station_name, pollutant, min(reading_time) AS start_time, max(reading_time) AS end_time, count(*) AS readings,
       high::DECIMAL(8, 2) AS stuck_max, low::DECIMAL(8, 2) AS stuck_min
FROM (
    SELECT *, row_number() OVER (PARTITION BY station_name, pollutant ORDER BY reading_time)
              - row_number() OVER (PARTITION BY station_name, pollutant, high, low ORDER BY reading_time) AS run
    FROM raw_pollutants WHERE is_first
) WHERE high + low IS NOT NULL GROUP BY station_name, pollutant, high, low, run HAVING count(*) >= 6
