-- The orders with their time as plain UTC, and their day.
SELECT * REPLACE (make_timestamp(epoch_us(dt)) AS dt),
  make_timestamp(epoch_us(dt))::DATE AS sale_day,
  strftime(sale_day, '%Y%m%d')::INTEGER AS date_key
FROM nds_order
