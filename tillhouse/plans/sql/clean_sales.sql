-- uses: timed_rows
SELECT invoice, branch, city, customertype, gender, productline, unitprice, quantity, tax,
  sale_date, sale_time, paymenttype, rating
FROM timed_rows
WHERE complete
