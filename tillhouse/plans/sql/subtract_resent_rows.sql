-- uses: timed_rows
SELECT invoice, branch, city, customertype, gender, productline, unitprice, quantity, tax,
  sale_date, sale_time, paymenttype, rating, received_at
FROM timed_rows
QUALIFY received_at = min(received_at) OVER (PARTITION BY
  invoice, branch, city, customertype, gender, productline, unitprice, quantity, tax,
  sale_date, sale_time, paymenttype, rating)
