SELECT branch, count(*) AS checked, count(*) - count(stated) AS unreadable,
  count(*) FILTER (abs(stated - net - tax) > 0.01) AS wrong_totals,
  count(*) FILTER (abs(tax - net * 0.05) > 0.01) AS wrong_taxes
FROM (
  SELECT branch, tax, unitprice::DECIMAL(36, 2) * quantity AS net,
    try_cast(regexp_extract(total, '^-?[0-9]{1,16}(\.[0-9]{1,4})?$') AS DECIMAL(20, 4)) AS stated
  FROM till_rows
)
WHERE net + tax IS NOT NULL
GROUP BY branch
