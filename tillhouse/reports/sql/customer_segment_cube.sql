-- uses: valid_sales
SELECT grouping(gender, customertype, paymenttype)::INTEGER AS margin,
  gender, customertype, paymenttype, count(*) AS sale_count, sum(total) AS revenue,
  sum(total)::DOUBLE / count(*) AS mean_total, sum(rating)::DOUBLE / count(*) AS mean_rating
FROM valid_sales
LEFT JOIN nds_gender USING (gender_id)
LEFT JOIN nds_customertype USING (customertype_id)
GROUP BY CUBE (gender, customertype, paymenttype)
HAVING count(*) > 0
