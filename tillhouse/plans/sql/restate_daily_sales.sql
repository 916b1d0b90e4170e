-- uses: storable_rows
SELECT strftime(dt, '%Y%m%d')::INTEGER AS date_key, branch, count(*) AS row_count,
  sum(quantity)::BIGINT AS units, sum(tax) AS tax,
  min(batch) AS first_batch, max(batch) AS last_batch
FROM (
  SELECT *, CASE WHEN received_at < TIMESTAMP '2019-02-01' THEN 1
                 WHEN received_at < TIMESTAMP '2019-03-01' THEN 2 ELSE 3 END AS batch
  FROM storable_rows
)
GROUP BY ALL
