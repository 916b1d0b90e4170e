-- uses: judged_orders
SELECT order_id, date_key, try_cast(net AS DECIMAL(20, 2)) AS salesprice,
  try_cast(gross AS DECIMAL(20, 4)) AS total
FROM judged_orders
