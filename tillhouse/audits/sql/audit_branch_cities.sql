-- uses: clean_sales
SELECT branch, city, coalesce(n, 0) AS row_count, coalesce(known, false) AS stored,
  count(*) OVER (PARTITION BY branch) AS city_count
FROM (SELECT branch, city, count(*) AS n FROM clean_sales GROUP BY ALL)
FULL JOIN (
  SELECT DISTINCT branch, city, true AS known FROM nds_branch JOIN nds_city USING (city_id)
) USING (branch, city)
QUALIFY city_count > 1
