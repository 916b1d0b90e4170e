-- uses: judged_orders
WITH candidates AS (
  SELECT *, date_key NOT BETWEEN 20190101 AND 20190330 AS off_calendar
  FROM judged_orders
  WHERE NOT regexp_matches(reasons, 'future_date|quantity|tax|invoice')
), breaches AS (
  SELECT 'date_key' AS key_name, count(*) AS violations, count(DISTINCT date_key) AS missing_values
  FROM candidates WHERE off_calendar
  UNION ALL SELECT 'branch_key', count(*), count(DISTINCT branch_id)
  FROM candidates WHERE contains(reasons, 'branch')
  UNION ALL SELECT 'customer_key', count(*), count(DISTINCT customer_id)
  FROM candidates WHERE contains(reasons, 'customer')
  UNION ALL SELECT 'product_key', count(*), count(DISTINCT product_id)
  FROM candidates WHERE contains(reasons, 'product')
  UNION ALL SELECT 'paymenttype_key', count(*), count(DISTINCT paymenttype_id)
  FROM candidates WHERE contains(reasons, 'paymenttype')
)
SELECT key_name, (SELECT count(*) FROM candidates) AS candidates, violations, missing_values
FROM breaches
