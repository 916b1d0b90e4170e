-- All columns but order_id, which follows the order in which the rows happen to be read.
-- uses: repair_quarantined_rows, timed_rows, readable_times, utc_orders
SELECT invoice, branch, city, customertype, gender, productline, unitprice, quantity, tax, dt,
  paymenttype, rating
FROM (
  SELECT * FROM repair_quarantined_rows
  UNION ALL BY NAME
  SELECT * EXCLUDE (dt) FROM timed_rows WHERE complete AND dt IS NULL
)
JOIN readable_times USING (sale_date, sale_time)
ANTI JOIN utc_orders USING (invoice, dt)
