-- uses: raw_pollutants
WITH centres AS (SELECT *, (high + low) / 2 AS value FROM raw_pollutants WHERE is_first),
     anchors AS (FROM centres WHERE value <> 0)
SELECT gap.id, gap.pollutant, gap.station_name, gap.reading_time, a.reading_time AS before_time,
       b.reading_time AS after_time,
       CASE WHEN after_time <= before_time + INTERVAL 6 HOUR
            THEN a.value + (b.value - a.value) * (epoch_us(gap.reading_time) - epoch_us(before_time))
                           / (epoch_us(after_time) - epoch_us(before_time)) END AS filled_value
FROM (FROM centres WHERE value IS NULL) AS gap
ASOF LEFT JOIN anchors AS a
    ON a.station_name = gap.station_name AND a.pollutant = gap.pollutant AND gap.reading_time > a.reading_time
ASOF LEFT JOIN anchors AS b
    ON b.station_name = gap.station_name AND b.pollutant = gap.pollutant AND gap.reading_time < b.reading_time
