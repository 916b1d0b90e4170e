-- uses: judged_orders
SELECT order_id, dt, invoice, unitprice, quantity, try_cast(net AS DECIMAL(20, 2)) AS salesprice,
  tax, try_cast(gross AS DECIMAL(20, 4)) AS total, reasons
FROM judged_orders
WHERE reasons != ''
