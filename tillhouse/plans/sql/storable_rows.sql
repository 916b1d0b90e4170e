-- The till rows that can become orders.
-- uses: timed_rows
SELECT * FROM timed_rows WHERE complete AND dt IS NOT NULL
