-- Only the calendar can lack a row: orders without one of the others are rejected.
-- uses: valid_sales
SELECT 'dds_fact_order' AS table_name, 'date_key' AS column_name, count(*) AS row_count,
  count(*) FILTER (off_calendar) AS violations,
  count(DISTINCT date_key) FILTER (off_calendar) AS missing_ids
FROM (SELECT date_key, date_key NOT BETWEEN 20190101 AND 20190330 AS off_calendar FROM valid_sales)
UNION ALL
SELECT 'dds_fact_order', unnest(['branch_key', 'customer_key', 'product_key', 'paymenttype_key']),
  (SELECT count(*) FROM valid_sales), 0, 0
