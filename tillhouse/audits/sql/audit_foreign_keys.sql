-- uses: stored_ids, used_ids
SELECT k.child AS table_name, k.entity || '_id' AS column_name, count(u.id) AS row_count,
  count(u.id) - count(s.id) AS violations, count(DISTINCT u.id) FILTER (s.id IS NULL) AS missing_ids
FROM (VALUES ('nds_branch', 'city'), ('nds_product', 'productline'), ('nds_customer', 'gender'),
  ('nds_customer', 'customertype'), ('nds_order', 'branch'), ('nds_order', 'customer'),
  ('nds_order', 'product'), ('nds_order', 'paymenttype')) AS k(child, entity)
LEFT JOIN used_ids u ON u.parent = 'nds_' || k.entity
LEFT JOIN stored_ids s ON s.table_name = u.parent AND s.id = u.id
GROUP BY k.child, k.entity
