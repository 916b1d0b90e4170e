-- uses: valid_sales
SELECT branch_id,
  (row_number() OVER (PARTITION BY branch_id ORDER BY revenue DESC, product_id))::INTEGER AS place,
  product_id, productline, unitprice, units, revenue,
  revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY branch_id))::DOUBLE AS share
FROM (
  SELECT branch_id, product_id, productline, unitprice, sum(quantity)::BIGINT AS units,
    sum(total) AS revenue
  FROM valid_sales LEFT JOIN nds_productline USING (productline_id)
  GROUP BY ALL
)
QUALIFY place <= 10
