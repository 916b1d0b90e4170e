-- All columns but order_id, which follows the order in which the files happen to be read.
-- uses: complete_lines
SELECT invoice, branch, city, customertype, gender, productline, unitprice, quantity, tax, dt,
  paymenttype, rating
FROM complete_lines
WHERE dt IS NOT NULL
