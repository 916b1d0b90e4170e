-- uses: valid_sales
SELECT branch_id, productline_id, count(*) AS sale_count,
  sum(rating)::DOUBLE / count(*) AS mean_rating, median(rating::DOUBLE) AS median_rating,
  count(*) FILTER (rating < 5) / count(*) AS low_share, mean_rating / max(line_mean) AS rating_index
FROM valid_sales
JOIN (
  SELECT productline_id, sum(rating)::DOUBLE / count(*) AS line_mean FROM valid_sales GROUP BY ALL
) USING (productline_id)
GROUP BY branch_id, productline_id
