-- Every id of the normalised store, with its table.
SELECT 'nds_city' AS table_name, city_id AS id FROM nds_city
UNION ALL SELECT 'nds_gender', gender_id FROM nds_gender
UNION ALL SELECT 'nds_customertype', customertype_id FROM nds_customertype
UNION ALL SELECT 'nds_productline', productline_id FROM nds_productline
UNION ALL SELECT 'nds_paymenttype', paymenttype_id FROM nds_paymenttype
UNION ALL SELECT 'nds_branch', branch_id FROM nds_branch
UNION ALL SELECT 'nds_product', product_id FROM nds_product
UNION ALL SELECT 'nds_customer', customer_id FROM nds_customer
UNION ALL SELECT 'nds_order', order_id FROM nds_order
