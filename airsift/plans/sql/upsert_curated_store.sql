-- uses: archived as readings, accepted, curated
WITH incoming AS (
    SELECT * EXCLUDE (arrival, batch) FROM curated
    QUALIFY arrival = max(arrival) OVER (PARTITION BY last_updated_datetime, station_name)
)
SELECT *, 'kept' AS outcome FROM curated_store ANTI JOIN incoming USING (last_updated_datetime, station_name)
UNION ALL SELECT *, 'updated' FROM incoming SEMI JOIN curated_store USING (last_updated_datetime, station_name)
UNION ALL SELECT *, 'inserted' FROM incoming ANTI JOIN curated_store USING (last_updated_datetime, station_name)
