WITH steps AS (
    SELECT station_name, lag(gap_end) OVER (PARTITION BY station_name ORDER BY gap_end) AS gap_start, gap_end,
           (epoch_us(gap_end) - epoch_us(gap_start) + 999999) // 1000000 AS gap_seconds
    FROM (SELECT DISTINCT station_name, lastupdatedatetime AS gap_end FROM raw_store WHERE gap_end IS NOT NULL)
), usual AS (
    SELECT station_name, list(gap_seconds ORDER BY gap_seconds)[(count(gap_seconds) + 1) // 2] AS usual_seconds
    FROM steps GROUP BY station_name
)
SELECT *, gap_seconds // usual_seconds - 1 AS missed_readings
FROM steps JOIN usual USING (station_name) WHERE gap_seconds > 3 * usual_seconds
