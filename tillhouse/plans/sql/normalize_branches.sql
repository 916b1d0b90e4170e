-- uses: clean_sales
SELECT row_number() OVER (ORDER BY branch, city) - 1 AS branch_id,
  dense_rank() OVER (ORDER BY city) - 1 AS city_id, branch, city
FROM (SELECT DISTINCT branch, city FROM clean_sales)
