-- uses: timed_rows
WITH cells AS (
  FROM (SELECT missing, COLUMNS(* EXCLUDE (missing, complete, dt, received_at))::VARCHAR
        FROM timed_rows)
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (missing))))
)
SELECT column_name, column_name NOT IN ('total', 'cogs', 'grossmargin', 'grossincome') AS required,
  count(missing) AS row_count, count(missing) - count(cell) AS null_count,
  count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
  count(*) FILTER (missing = column_name) AS sole_cause
FROM unnest(['invoice', 'branch', 'city', 'customertype', 'gender', 'productline', 'unitprice',
             'quantity', 'tax', 'total', 'sale_date', 'sale_time', 'paymenttype', 'cogs',
             'grossmargin', 'grossincome', 'rating']) AS names(column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
