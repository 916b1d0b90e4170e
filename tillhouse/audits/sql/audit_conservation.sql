-- uses: timed_rows, judged_orders
WITH outcomes AS (
  SELECT 'till_rows' AS source, quantity,
    CASE WHEN NOT complete THEN 'incomplete' WHEN dt IS NULL THEN 'bad_dt' ELSE 'loaded' END
      AS outcome
  FROM timed_rows
  UNION ALL SELECT 'nds_order', quantity, if(reasons = '', 'loaded', 'rejected') FROM judged_orders
  UNION ALL SELECT 'nds_customer', NULL, if(rating BETWEEN 1 AND 10, 'loaded', 'rejected')
            FROM nds_customer
  UNION ALL SELECT 'nds_product', NULL, if(unitprice > 0, 'loaded', 'rejected') FROM nds_product
)
SELECT k.source, k.outcome, count(o.outcome) AS row_count,
  (sum(count(o.outcome)) OVER (PARTITION BY k.source))::BIGINT AS source_rows,
  if(k.source IN ('till_rows', 'nds_order'), coalesce(sum(quantity), 0), NULL)::BIGINT AS units
FROM (VALUES ('till_rows', 'incomplete'), ('till_rows', 'bad_dt'), ('till_rows', 'loaded'),
  ('nds_order', 'loaded'), ('nds_order', 'rejected'), ('nds_customer', 'loaded'),
  ('nds_customer', 'rejected'), ('nds_product', 'loaded'), ('nds_product', 'rejected'))
  AS k(source, outcome)
LEFT JOIN outcomes o ON o.source = k.source AND o.outcome = k.outcome
GROUP BY k.source, k.outcome
