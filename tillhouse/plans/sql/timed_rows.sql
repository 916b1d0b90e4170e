-- Every till row with its time of sale, if valid, and the names of its missing kept values.
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
  CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        AND NOT ends_with(sale_date, '/0000')
        AND regexp_full_match(sale_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
       THEN try_strptime(sale_date || ' ' || sale_time, '%m/%d/%Y %H:%M') END AS dt,
  concat_ws(',',
    if(invoice IS NULL, 'invoice', NULL), if(branch IS NULL, 'branch', NULL),
    if(city IS NULL, 'city', NULL), if(customertype IS NULL, 'customertype', NULL),
    if(gender IS NULL, 'gender', NULL), if(productline IS NULL, 'productline', NULL),
    if(unitprice IS NULL, 'unitprice', NULL), if(quantity IS NULL, 'quantity', NULL),
    if(tax IS NULL, 'tax', NULL), if(sale_date IS NULL, 'sale_date', NULL),
    if(sale_time IS NULL, 'sale_time', NULL), if(paymenttype IS NULL, 'paymenttype', NULL),
    if(rating IS NULL, 'rating', NULL)) AS missing,
  missing = '' AS complete
FROM till_rows
