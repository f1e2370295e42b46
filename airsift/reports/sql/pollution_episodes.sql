-- uses: hourly
SELECT station_name, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hour_count,
       avg(mean) AS index_mean, max(mean) AS peak_index, first(hour_start ORDER BY mean DESC, hour_start) AS peak_hour
FROM (
    SELECT station_name, hour_start, index_mean AS mean,
           hour_start - to_hours(row_number() OVER (PARTITION BY station_name ORDER BY hour_start)) AS episode
    FROM hourly WHERE index_mean >= 100
) GROUP BY station_name, episode HAVING count(*) >= 3
