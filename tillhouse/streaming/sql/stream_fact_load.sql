-- uses: utc_orders, valid_sales
SELECT o.order_id, if(s.order_id IS NULL, 'rejected', 'fact') AS target, o.date_key,
  s.salesprice, s.total
FROM utc_orders o LEFT JOIN valid_sales s ON s.order_id = o.order_id
