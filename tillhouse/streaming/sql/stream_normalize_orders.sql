-- All columns but the ids, which follow the order of arrival.
-- uses: storable_rows
SELECT invoice, branch, city, customertype, gender, productline, unitprice, quantity, tax, dt,
  paymenttype, rating
FROM storable_rows
