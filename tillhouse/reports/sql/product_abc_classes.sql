-- uses: valid_sales
WITH ranked AS (
  SELECT *, row_number() OVER best_first AS place, sum(revenue) OVER best_first AS running,
    sum(revenue) OVER () AS whole
  FROM (SELECT product_id, sum(total) AS revenue FROM valid_sales GROUP BY product_id)
  WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, place, running::DOUBLE / whole::DOUBLE AS cumulative_share,
  CASE WHEN (running - revenue) * 100 < whole * 80 THEN 'A'
       WHEN (running - revenue) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
