-- All columns but order_id, which follows the order in which the rows happen to be read.
-- uses: storable_rows, utc_orders
SELECT invoice, branch, city, customertype, gender, productline, unitprice, quantity, tax, dt,
  paymenttype, rating,
  (SELECT min(branch_id) FROM nds_branch b JOIN nds_city c USING (city_id)
   WHERE b.branch = r.branch AND c.city = r.city) AS stored_branch_id,
  (SELECT min(customer_id)
   FROM nds_customer c JOIN nds_gender g USING (gender_id)
   JOIN nds_customertype t USING (customertype_id)
   WHERE t.customertype = r.customertype AND g.gender = r.gender AND c.rating = r.rating)
    AS stored_customer_id,
  (SELECT min(product_id) FROM nds_product p JOIN nds_productline l USING (productline_id)
   WHERE l.productline = r.productline AND p.unitprice = r.unitprice) AS stored_product_id,
  (SELECT min(paymenttype_id) FROM nds_paymenttype t WHERE t.paymenttype = r.paymenttype)
    AS stored_paymenttype_id
FROM storable_rows r
ANTI JOIN utc_orders USING (invoice, dt)
