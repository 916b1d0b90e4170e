-- A load repeats no key, and only a name from a lookup can be null or too long.
-- uses: dim_branch, dim_customer, dim_product
WITH shapes(table_name, keys, texts, others) AS (VALUES
  ('dds_dim_branch', ['id', 'branch_id'], ['branch', 'city'], []),
  ('dds_dim_customer', ['id', 'customer_id'], ['gender', 'customertype'], ['rating']),
  ('dds_dim_product', ['id', 'product_id'], ['productline'], ['unitprice']),
  ('dds_dim_paymenttype', ['id', 'paymenttype_id'], ['paymenttype'], []),
  ('dds_dim_calendar', ['id'], ['ansi_date'],
   ['date', 'day', 'week_number', 'month', 'year', 'work_day', 'weekend', 'holiday']),
  ('dds_fact_order', ['order_id'], ['invoice'],
   ['date_key', 'branch_key', 'customer_key', 'product_key', 'paymenttype_key', 'dt', 'unitprice',
    'quantity', 'salesprice', 'tax', 'total', 'month_key'])
), checks AS (
  SELECT table_name, 'unique' AS rule, unnest(keys) AS name FROM shapes
  UNION ALL SELECT table_name, 'not_null', unnest(keys || texts || others) FROM shapes
  UNION ALL SELECT table_name, 'width', unnest(texts) FROM shapes
), names AS (
  SELECT unnest(['branch', 'city']) AS name, unnest([branch, city]) AS text FROM dim_branch
  UNION ALL SELECT unnest(['gender', 'customertype']), unnest([gender, customertype])
            FROM dim_customer WHERE NOT rejected
  UNION ALL SELECT 'productline', productline FROM dim_product WHERE NOT rejected
  UNION ALL SELECT 'paymenttype', paymenttype FROM nds_paymenttype
), breaches AS (
  SELECT name, if(text IS NULL, 'not_null', 'width') AS rule, count(*) AS n
  FROM names
  WHERE text IS NULL OR length(text) > 250
  GROUP BY ALL
)
SELECT table_name, rule, name AS "columns", coalesce(n, 0) AS violations
FROM checks LEFT JOIN breaches USING (rule, name)
