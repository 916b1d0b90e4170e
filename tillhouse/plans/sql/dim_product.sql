SELECT if(rejected, NULL, row_number() OVER (PARTITION BY rejected ORDER BY product_id) - 1) AS id,
  product_id, productline, unitprice, rejected
FROM (SELECT *, unitprice <= 0 AS rejected FROM nds_product)
LEFT JOIN nds_productline USING (productline_id)
