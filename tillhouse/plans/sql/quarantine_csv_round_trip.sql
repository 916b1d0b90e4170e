-- uses: timed_rows
SELECT if(complete, 'quarantine.bad_dt', 'quarantine.nulls') AS quarantine,
  invoice, branch, city, customertype, gender, productline, unitprice, quantity, tax,
  sale_date, sale_time, paymenttype, rating
FROM timed_rows
WHERE NOT complete OR dt IS NULL
