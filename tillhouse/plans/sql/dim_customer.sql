SELECT if(rejected, NULL, row_number() OVER (PARTITION BY rejected ORDER BY customer_id) - 1) AS id,
  customer_id, gender, customertype, rating, rejected
FROM (SELECT *, rating NOT BETWEEN 1 AND 10 AS rejected FROM nds_customer)
LEFT JOIN nds_gender USING (gender_id)
LEFT JOIN nds_customertype USING (customertype_id)
