-- Every use of an id by a child row, with the tables of child and parent.
SELECT 'nds_branch' AS child, 'nds_city' AS parent, city_id AS id FROM nds_branch
UNION ALL SELECT 'nds_product', 'nds_productline', productline_id FROM nds_product
UNION ALL SELECT 'nds_customer', 'nds_gender', gender_id FROM nds_customer
UNION ALL SELECT 'nds_customer', 'nds_customertype', customertype_id FROM nds_customer
UNION ALL SELECT 'nds_order', 'nds_branch', branch_id FROM nds_order
UNION ALL SELECT 'nds_order', 'nds_customer', customer_id FROM nds_order
UNION ALL SELECT 'nds_order', 'nds_product', product_id FROM nds_order
UNION ALL SELECT 'nds_order', 'nds_paymenttype', paymenttype_id FROM nds_order
