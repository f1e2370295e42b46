-- uses: screened
-- The readings that reach the raw table. Their batch is the scope of their means.
SELECT *, batch AS scope FROM screened WHERE is_first AND fits_raw
