-- uses: typed_lines, complete_lines, trading_days
WITH judged AS (
  SELECT *, unitprice::DECIMAL(36, 2) * quantity AS net,
    rating BETWEEN 1 AND 10 AS well_rated,
    dt <= TIMESTAMP '2019-03-31' AND quantity > 0 AND tax BETWEEN 0 AND net
      AND net + tax < 10000000000000000 AND well_rated AND unitprice > 0
      AND regexp_full_match(invoice, '[0-9]{3}-[0-9]{2}-[0-9]{4}') AS is_fact
  FROM complete_lines
), sizes AS (
  SELECT (SELECT count(*) FROM typed_lines) - count(*) AS "quarantine.nulls",
    count(*) - count(dt) AS "quarantine.bad_dt",
    count(DISTINCT city) AS "nds.city", count(DISTINCT gender) AS "nds.gender",
    count(DISTINCT customertype) AS "nds.customertype",
    count(DISTINCT productline) AS "nds.productline",
    count(DISTINCT paymenttype) AS "nds.paymenttype",
    count(DISTINCT (branch, city)) AS "nds.branch",
    count(DISTINCT (productline, unitprice)) AS "nds.product",
    count(DISTINCT (customertype, gender, rating)) AS "nds.customer",
    count(dt) AS "nds.order",
    (SELECT count(*) FROM trading_days) AS "dds.dim_calendar",
    "nds.branch" AS "dds.dim_branch", "nds.paymenttype" AS "dds.dim_paymenttype",
    count(DISTINCT (customertype, gender, rating)) FILTER (well_rated) AS "dds.dim_customer",
    count(DISTINCT (productline, unitprice)) FILTER (unitprice > 0) AS "dds.dim_product",
    count(*) FILTER (is_fact) AS "dds.fact_order",
    "nds.customer" - "dds.dim_customer" AS "rejected.customer",
    "nds.product" - "dds.dim_product" AS "rejected.product",
    "nds.order" - "dds.fact_order" AS "rejected.order"
  FROM judged
)
SELECT table_name, row_count,
  if(table_name = 'dds.fact_order',
     (SELECT coalesce(sum(net + tax), 0) FROM judged WHERE is_fact),
     NULL)::DECIMAL(38, 4) AS revenue
FROM sizes UNPIVOT (row_count FOR table_name IN (COLUMNS(*)))
