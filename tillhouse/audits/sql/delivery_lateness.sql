-- uses: timed_rows
WITH branches AS (
  SELECT branch, count(*) AS row_count, count(*) FILTER (delay < 0) AS early_rows,
    count(*) FILTER (delay > 86400) AS late_rows,
    list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
  FROM (
    SELECT branch, epoch(date_trunc('second', received_at))::BIGINT - epoch(dt)::BIGINT AS delay
    FROM timed_rows
    WHERE branch IS NOT NULL AND dt IS NOT NULL
  )
  GROUP BY branch
)
SELECT * EXCLUDE (delays), delays[(len(delays) + 1) // 2] AS median_delay,
  delays[(95 * len(delays) + 99) // 100] AS p95_delay, delays[-1] AS max_delay
FROM branches
