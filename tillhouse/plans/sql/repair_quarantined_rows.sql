-- uses: timed_rows
WITH cities AS (
  SELECT branch, min(city) AS known_city
  FROM nds_branch JOIN nds_city USING (city_id)
  GROUP BY branch
  HAVING count(DISTINCT city) = 1
), filled AS (
  SELECT invoice, branch, coalesce(r.city, known_city) AS city, customertype, gender, productline,
    unitprice, quantity,
    coalesce(r.tax, try_cast(unitprice::DECIMAL(36, 2) * quantity * 0.05 AS DECIMAL(20, 4))) AS tax,
    sale_date, sale_time, paymenttype, rating, missing AS repaired
  FROM timed_rows r LEFT JOIN cities USING (branch)
  WHERE NOT complete
)
SELECT * FROM filled WHERE COLUMNS(*) IS NOT NULL
