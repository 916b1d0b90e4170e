-- uses: storable_rows
WITH sales AS (
  SELECT productline, (year(dt) * 100 + month(dt))::INT AS month,
    unitprice::DECIMAL(38, 2) * quantity AS price,
    if(regexp_full_match(cogs, '[0-9]{1,16}(\.[0-9]{1,4})?'), cogs, NULL)::DECIMAL(38, 4) AS cost
  FROM storable_rows
  WHERE dt <= TIMESTAMP '2019-03-31' AND unitprice > 0 AND quantity > 0
    AND tax BETWEEN 0 AND price AND price + tax < 10000000000000000
    AND rating BETWEEN 1 AND 10 AND regexp_full_match(invoice, '[0-9]{3}-[0-9]{2}-[0-9]{4}')
), totals AS (
  SELECT productline, month, count(*) AS sale_count, count(cost) AS costed,
    coalesce(sum(price) FILTER (cost IS NOT NULL), 0)::DECIMAL(38, 4) AS net,
    coalesce(sum(cost), 0)::DECIMAL(38, 4) AS cost
  FROM sales
  GROUP BY ALL
)
SELECT *, net - cost AS gross_income, (net - cost)::DOUBLE / nullif(net, 0)::DOUBLE AS margin
FROM totals
