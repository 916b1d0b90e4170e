-- uses: clean_sales
WITH delivered AS (
  UNPIVOT (SELECT branch, city, gender, customertype, productline, paymenttype FROM clean_sales)
  ON COLUMNS(*) INTO NAME column_name VALUE name
), known (column_name, name) AS (
  SELECT 'branch', branch FROM nds_branch
  UNION ALL SELECT 'city', city FROM nds_city
  UNION ALL SELECT 'gender', gender FROM nds_gender
  UNION ALL SELECT 'customertype', customertype FROM nds_customertype
  UNION ALL SELECT 'productline', productline FROM nds_productline
  UNION ALL SELECT 'paymenttype', paymenttype FROM nds_paymenttype
)
SELECT d.*, (
  SELECT min(k.name) FROM known k
  WHERE k.column_name = d.column_name AND lower(trim(k.name, ' ')) = lower(trim(d.name, ' '))
) AS variant_of
FROM (SELECT column_name, name, count(*) AS row_count FROM delivered GROUP BY ALL) d
ANTI JOIN known USING (column_name, name)
