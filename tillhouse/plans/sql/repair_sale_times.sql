-- uses: timed_rows, readable_times
SELECT invoice, sale_date AS sent_date, sale_time AS sent_time, readable_times.dt
FROM timed_rows
JOIN readable_times USING (sale_date, sale_time)
WHERE complete AND timed_rows.dt IS NULL
