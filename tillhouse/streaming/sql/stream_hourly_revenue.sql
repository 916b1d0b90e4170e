-- uses: storable_rows
SELECT branch, date_trunc('hour', dt) AS hour_start, count(*) FILTER (on_time) AS on_time_rows,
  count(*) FILTER (NOT on_time) AS stray_rows,
  coalesce(sum(amount) FILTER (on_time), 0)::DECIMAL(38, 4) AS revenue
FROM (
  SELECT *, unitprice::DECIMAL(36, 2) * quantity + tax AS amount,
    received_at BETWEEN dt AND dt + INTERVAL 24 HOUR AS on_time
  FROM storable_rows
)
WHERE unitprice > 0 AND quantity > 0 AND amount < 10000000000000000
GROUP BY ALL
