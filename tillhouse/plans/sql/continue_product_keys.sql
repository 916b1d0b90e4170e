-- uses: clean_sales
WITH known AS (
  SELECT product_id, productline, unitprice
  FROM nds_product LEFT JOIN nds_productline USING (productline_id)
), largest AS (
  SELECT coalesce(max(product_id), -1) AS id
  FROM (SELECT product_id FROM nds_product UNION ALL SELECT product_id FROM nds_order)
)
SELECT product_id, product_id AS stored_id, productline, unitprice FROM known
UNION ALL
SELECT (SELECT id FROM largest) + row_number() OVER (ORDER BY productline, unitprice), NULL, *
FROM (
  SELECT productline, unitprice FROM clean_sales EXCEPT SELECT productline, unitprice FROM known
)
