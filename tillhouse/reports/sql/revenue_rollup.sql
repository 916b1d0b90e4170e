-- uses: valid_sales
SELECT (3 - grouping(city) - grouping(branch) - grouping(productline))::INTEGER AS level,
  city, branch, productline, count(*) AS sale_count, coalesce(sum(quantity), 0)::BIGINT AS units,
  coalesce(sum(salesprice), 0)::DECIMAL(38, 4) AS net, coalesce(sum(tax), 0) AS tax,
  coalesce(sum(total), 0) AS revenue
FROM valid_sales
LEFT JOIN nds_city USING (city_id)
LEFT JOIN nds_productline USING (productline_id)
GROUP BY ROLLUP (city, branch, productline)
