-- uses: timed_rows
SELECT invoice, sale_date, sale_time, dt, strftime(dt, '%Y%m%d')::INTEGER AS date_key
FROM timed_rows
WHERE complete
