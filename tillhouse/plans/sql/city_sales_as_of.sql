-- uses: storable_rows, branch_city_history
WITH placed AS (
  SELECT strftime(dt, '%Y%m')::INTEGER AS month, quantity, v.city AS city_then, n.city AS city_now
  FROM storable_rows r
  JOIN branch_city_history v
    ON v.branch = r.branch AND dt >= v.valid_from AND (dt < v.valid_to OR v.valid_to IS NULL)
  JOIN branch_city_history n ON n.branch = r.branch AND n.valid_to IS NULL
  WHERE dt <= TIMESTAMP '2019-03-31'
)
SELECT city, month, sum(earlier)::BIGINT AS units_then, sum(later)::BIGINT AS units_now
FROM (
  SELECT city_then AS city, month, quantity AS earlier, 0 AS later FROM placed
  UNION ALL SELECT city_now, month, 0, quantity FROM placed
)
GROUP BY city, month
