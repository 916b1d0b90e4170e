-- uses: clean_sales
SELECT lookup, value, row_number() OVER (PARTITION BY lookup ORDER BY value) - 1 AS id
FROM (
  SELECT DISTINCT lookup, value
  FROM clean_sales
  UNPIVOT (value FOR lookup IN (city, gender, customertype, productline, paymenttype))
)
