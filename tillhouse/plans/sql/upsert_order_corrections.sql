-- All columns but order_id, which for inserted orders follows the order of reading.
-- uses: stream_upsert_sales, utc_orders
SELECT o.order_id AS stored_order_id, invoice, dt,
  coalesce(w.quantity, o.quantity) AS quantity, coalesce(w.tax, o.tax) AS tax,
  CASE WHEN o.order_id IS NULL THEN 'inserted'
       WHEN w.quantity != o.quantity OR w.tax != o.tax THEN 'updated'
       ELSE 'kept' END AS action
FROM utc_orders o FULL JOIN stream_upsert_sales w USING (invoice, dt)
