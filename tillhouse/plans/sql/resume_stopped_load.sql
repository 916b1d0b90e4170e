-- uses: timed_rows
WITH sizes AS (
  SELECT count(DISTINCT city) AS "nds.city", count(DISTINCT gender) AS "nds.gender",
    count(DISTINCT customertype) AS "nds.customertype",
    count(DISTINCT productline) AS "nds.productline",
    count(DISTINCT paymenttype) AS "nds.paymenttype",
    count(DISTINCT (branch, city)) AS "nds.branch",
    count(DISTINCT (productline, unitprice)) AS "nds.product",
    count(DISTINCT (customertype, gender, rating)) AS "nds.customer", count(dt) AS "nds.order"
  FROM timed_rows
  WHERE complete
)
SELECT table_name, row_count, row_count AS distinct_ids, 0::BIGINT AS dangling
FROM sizes UNPIVOT (row_count FOR table_name IN (COLUMNS(*)))
UNION ALL
SELECT 'quarantine.nulls', count(*), NULL, NULL FROM timed_rows WHERE NOT complete
UNION ALL
SELECT 'quarantine.bad_dt', count(*), NULL, NULL FROM timed_rows WHERE complete AND dt IS NULL
