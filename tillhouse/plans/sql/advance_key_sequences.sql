-- uses: stored_ids, used_ids
SELECT t.table_name, count(s.id) AS row_count, max(s.id) AS max_id,
  coalesce(greatest(max(s.id), max(u.largest)) + 1, 0) AS next_id
FROM unnest(['nds_city', 'nds_gender', 'nds_customertype', 'nds_productline', 'nds_paymenttype',
             'nds_branch', 'nds_product', 'nds_customer', 'nds_order']) AS t(table_name)
LEFT JOIN stored_ids s USING (table_name)
LEFT JOIN (SELECT parent, max(id) AS largest FROM used_ids GROUP BY parent) u
  ON u.parent = t.table_name
GROUP BY t.table_name
