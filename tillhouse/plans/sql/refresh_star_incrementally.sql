-- uses: valid_sales
SELECT product_id, row_number() OVER (ORDER BY first_load, product_id) - 1 AS product_key,
  first_load, fact_count, revenue
FROM (
  SELECT product_id, if(min(dt) < TIMESTAMP '2019-03-01', 1, 2) AS first_load,
    count(*) AS fact_count, sum(total) AS revenue
  FROM valid_sales
  GROUP BY product_id
)
