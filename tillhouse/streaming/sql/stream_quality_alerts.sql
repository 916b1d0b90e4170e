-- uses: timed_rows
SELECT branch, time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(back) AS period_start,
  count(*) AS row_count, count(*) FILTER (NOT complete) AS incomplete_rows,
  incomplete_rows >= 3 AND incomplete_rows * 5 >= row_count AS alert
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM timed_rows)
GROUP BY branch, period_start
