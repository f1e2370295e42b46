-- uses: daily
SELECT station_name, count(DISTINCT earlier_day) + 1 AS day_count, median(slope) AS slope_per_day,
       count(*) FILTER (slope > 0) AS rising_pairs, count(*) FILTER (slope < 0) AS falling_pairs
FROM (
    SELECT a.station_name, a.reading_day AS earlier_day,
           (b.index_mean - a.index_mean) / (b.reading_day - a.reading_day) AS slope
    FROM daily AS a JOIN daily AS b ON a.station_name = b.station_name AND a.reading_day < b.reading_day
) GROUP BY station_name HAVING day_count >= 3
