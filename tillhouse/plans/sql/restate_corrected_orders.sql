-- A correction can only change the outcome of the rules on quantity, tax and overflow.
-- uses: judged_orders, stream_upsert_sales
WITH corrected AS (
  SELECT o.order_id, o.reasons, w.quantity, w.tax, o.quantity AS old_quantity, o.tax AS old_tax,
    o.unitprice::DECIMAL(36, 2) * w.quantity AS new_net
  FROM judged_orders o JOIN stream_upsert_sales w USING (invoice, dt)
  WHERE w.quantity != o.quantity OR w.tax != o.tax
)
SELECT order_id,
  if(NOT regexp_matches(reasons, 'future_date|invoice|branch|customer|product|paymenttype')
     AND quantity > 0 AND tax BETWEEN 0 AND new_net AND new_net + tax < 10000000000000000,
     'fact', 'rejected') AS target,
  quantity, tax, try_cast(new_net + tax AS DECIMAL(20, 4)) AS total, old_quantity, old_tax
FROM corrected
