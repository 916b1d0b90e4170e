-- uses: clean_sales
SELECT row_number() OVER (ORDER BY customertype, gender, rating) - 1 AS customer_id,
  dense_rank() OVER (ORDER BY gender) - 1 AS gender_id,
  dense_rank() OVER (ORDER BY customertype) - 1 AS customertype_id, customertype, gender, rating
FROM (SELECT DISTINCT customertype, gender, rating FROM clean_sales)
