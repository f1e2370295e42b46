-- uses: backfill_curated
SELECT * EXCLUDE (row_id, batch_id) FROM backfill_curated
