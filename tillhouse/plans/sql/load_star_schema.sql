-- uses: valid_sales, dim_branch, dim_customer, dim_product
SELECT s.date_key, b.id AS branch_key, c.id AS customer_key, p.id AS product_key,
  t.id AS paymenttype_key, s.dt, s.invoice, s.unitprice, s.quantity, s.salesprice, s.tax, s.total,
  b.branch, b.city, c.gender, c.customertype, c.rating, p.productline, s.paymenttype
FROM valid_sales s
JOIN dim_branch b USING (branch_id)
JOIN dim_customer c USING (customer_id)
JOIN dim_product p USING (product_id)
JOIN (
  SELECT paymenttype_id, row_number() OVER (ORDER BY paymenttype_id) - 1 AS id FROM nds_paymenttype
) t USING (paymenttype_id)
