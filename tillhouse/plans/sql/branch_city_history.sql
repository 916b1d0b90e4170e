-- uses: storable_rows
WITH votes AS (
  SELECT branch, dt::DATE AS sale_day, city, count(*) AS n
  FROM storable_rows
  WHERE dt <= TIMESTAMP '2019-03-31'
  GROUP BY ALL
), days AS (
  SELECT branch, sale_day, first(city ORDER BY n DESC, city) AS city, sum(n) AS n
  FROM votes
  GROUP BY branch, sale_day
), runs AS (
  SELECT branch, city, min(sale_day) AS valid_from, sum(n)::BIGINT AS row_count
  FROM (
    SELECT *, row_number() OVER (PARTITION BY branch ORDER BY sale_day)
      - row_number() OVER (PARTITION BY branch, city ORDER BY sale_day) AS run
    FROM days
  )
  GROUP BY branch, city, run
)
SELECT branch, (row_number() OVER in_time)::INTEGER AS version, city, valid_from,
  lead(valid_from) OVER in_time AS valid_to, row_count
FROM runs
WINDOW in_time AS (PARTITION BY branch ORDER BY valid_from)
