-- uses: rows_in_both_tables
-- The failure leaves no trace.
SELECT * FROM rows_in_both_tables
