-- uses: utc_orders
SELECT invoice, count(*) AS order_count,
  count(DISTINCT (branch_id, customer_id, product_id, paymenttype_id, quantity, tax, dt))
    AS distinct_sales,
  count(DISTINCT branch_id) AS branch_count, min(dt) AS first_dt, max(dt) AS last_dt,
  if(distinct_sales = 1, 'repeat', 'clash') AS kind
FROM utc_orders
GROUP BY invoice
HAVING count(*) > 1
