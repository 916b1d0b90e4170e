-- uses: utc_orders
SELECT order_id,
  min(order_id) OVER (
    PARTITION BY branch_id, customer_id, product_id, paymenttype_id, invoice, quantity, tax, dt
  ) AS kept_order_id,
  invoice, dt, quantity, tax
FROM utc_orders
QUALIFY order_id > kept_order_id
