-- uses: raw_measures_by_day as accepted, curated
SELECT arrival AS id, * EXCLUDE (arrival, batch)
FROM curated ANTI JOIN curated_store USING (last_updated_datetime, station_name)
WHERE arrival IN (
    SELECT min(id) FROM raw_store WHERE lattitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY lastupdatedatetime, station_name
)
