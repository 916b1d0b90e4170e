-- Every order with its exact amounts and the rules that it breaks.
-- uses: utc_orders
SELECT o.*, b.branch, b.city_id, c.gender_id, c.customertype_id, c.rating,
  p.productline_id, p.unitprice, t.paymenttype,
  p.unitprice::DECIMAL(36, 2) * o.quantity AS net,
  net + o.tax AS gross,
  concat_ws(',',
    if(o.dt > TIMESTAMP '2019-03-31', 'future_date', NULL),
    if(o.quantity <= 0, 'quantity', NULL),
    if(o.tax < 0 OR o.tax > net, 'tax', NULL),
    if(NOT regexp_full_match(o.invoice, '[0-9]{3}-[0-9]{2}-[0-9]{4}'), 'invoice', NULL),
    if(abs(gross) >= 10000000000000000, 'overflow', NULL),
    if(b.branch_id IS NULL, 'branch', NULL),
    if(c.customer_id IS NULL, 'customer', NULL),
    if(p.product_id IS NULL, 'product', NULL),
    if(t.paymenttype_id IS NULL, 'paymenttype', NULL)) AS reasons
FROM utc_orders o
LEFT JOIN nds_branch b ON b.branch_id = o.branch_id
LEFT JOIN nds_customer c ON c.customer_id = o.customer_id AND c.rating BETWEEN 1 AND 10
LEFT JOIN nds_product p ON p.product_id = o.product_id AND p.unitprice > 0
LEFT JOIN nds_paymenttype t ON t.paymenttype_id = o.paymenttype_id
