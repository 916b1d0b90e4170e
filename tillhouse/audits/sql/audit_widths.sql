WITH texts AS (
  FROM till_rows
  UNPIVOT (cell FOR check_name IN
    (invoice, branch, city, customertype, gender, productline, paymenttype))
), amounts AS (
  SELECT unitprice::DECIMAL(36, 2) * quantity AS net, net + tax AS gross FROM till_rows
)
SELECT check_name, count(cell) AS checked, count(*) FILTER (length(cell) > 250) AS violations,
  max(length(cell))::INTEGER AS longest
FROM unnest(['invoice', 'branch', 'city', 'customertype', 'gender', 'productline', 'paymenttype'])
  AS names(check_name)
LEFT JOIN texts USING (check_name)
GROUP BY check_name
UNION ALL
SELECT 'salesprice', count(net), count(*) FILTER (abs(net) >= 1000000000000000000), NULL
FROM amounts
UNION ALL
SELECT 'total', count(gross), count(*) FILTER (abs(gross) >= 10000000000000000), NULL FROM amounts
