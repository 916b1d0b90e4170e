-- uses: valid_sales
SELECT *, revenue::DOUBLE / (sum(revenue) OVER branch_month)::DOUBLE AS share,
  revenue = max(revenue) OVER branch_month AS is_top
FROM (
  SELECT branch_id, date_key // 100 AS month, paymenttype, count(*) AS sale_count,
    sum(total) AS revenue
  FROM valid_sales
  GROUP BY ALL
)
WINDOW branch_month AS (PARTITION BY branch_id, month)
