-- uses: stored_ids
WITH checks AS (
  SELECT 'nds_' || entity AS table_name, unnest([true, false]) AS is_id,
    unnest([entity || '_id', business_key]) AS key_columns
  FROM (VALUES ('city', 'city'), ('gender', 'gender'), ('customertype', 'customertype'),
    ('productline', 'productline'), ('paymenttype', 'paymenttype'), ('branch', 'branch'),
    ('product', 'productline_id,unitprice'), ('customer', 'gender_id,customertype_id,rating'),
    ('order', 'invoice')) AS entities(entity, business_key)
), key_values AS (
  SELECT table_name, true AS is_id, id::VARCHAR AS value FROM stored_ids
  UNION ALL SELECT 'nds_city', false, city FROM nds_city
  UNION ALL SELECT 'nds_gender', false, gender FROM nds_gender
  UNION ALL SELECT 'nds_customertype', false, customertype FROM nds_customertype
  UNION ALL SELECT 'nds_productline', false, productline FROM nds_productline
  UNION ALL SELECT 'nds_paymenttype', false, paymenttype FROM nds_paymenttype
  UNION ALL SELECT 'nds_branch', false, branch FROM nds_branch
  UNION ALL SELECT 'nds_product', false, concat_ws(',', productline_id, unitprice) FROM nds_product
  UNION ALL SELECT 'nds_customer', false, concat_ws(',', gender_id, customertype_id, rating)
            FROM nds_customer
  UNION ALL SELECT 'nds_order', false, invoice FROM nds_order
)
SELECT table_name, key_columns, coalesce(sum(n), 0)::BIGINT AS row_count,
  count(*) FILTER (n > 1) AS repeated_values, row_count - count(n) AS surplus_rows
FROM checks
LEFT JOIN (SELECT *, count(*) AS n FROM key_values GROUP BY ALL) USING (table_name, is_id)
GROUP BY table_name, key_columns
