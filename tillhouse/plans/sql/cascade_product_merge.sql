SELECT order_id, product_id AS old_product_id, new_product_id
FROM nds_order
JOIN (
  SELECT product_id, min(product_id) OVER (PARTITION BY productline_id, unitprice) AS new_product_id
  FROM nds_product
) USING (product_id)
WHERE product_id != new_product_id
