-- uses: clean_sales
SELECT row_number() OVER (ORDER BY productline, unitprice) - 1 AS product_id,
  dense_rank() OVER (ORDER BY productline) - 1 AS productline_id, productline, unitprice
FROM (SELECT DISTINCT productline, unitprice FROM clean_sales)
