-- uses: raw_ranges
SELECT station_name, reading_time::DATE AS reading_day, sensor, count(*) AS readings, min(least(high, low)) AS lowest,
       max(greatest(high, low)) AS highest, avg(high + low) / 2 AS mean_value
FROM raw_ranges WHERE is_first AND high + low IS NOT NULL GROUP BY ALL
