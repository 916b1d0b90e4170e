-- uses: stored_ids, used_ids
SELECT s.table_name, s.id, count(u.id) AS order_count,
  if(order_count = 0, 'deleted', 'restricted') AS action
FROM stored_ids s LEFT JOIN used_ids u ON u.parent = s.table_name AND u.id = s.id
WHERE s.table_name IN ('nds_branch', 'nds_customer', 'nds_product', 'nds_paymenttype')
GROUP BY s.table_name, s.id
