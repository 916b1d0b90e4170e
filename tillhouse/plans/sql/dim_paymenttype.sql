SELECT row_number() OVER (ORDER BY paymenttype_id) - 1 AS id, paymenttype_id, paymenttype,
  (SELECT count(*) FROM nds_order o WHERE o.paymenttype_id = t.paymenttype_id) AS order_count
FROM nds_paymenttype t
