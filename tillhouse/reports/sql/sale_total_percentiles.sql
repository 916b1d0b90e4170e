-- uses: valid_sales
WITH ranked AS (
  SELECT branch_id, len(totals) AS sale_count,
    totals[(25 * sale_count + 99) // 100] AS p25, totals[(50 * sale_count + 99) // 100] AS p50,
    totals[(90 * sale_count + 99) // 100] AS p90, totals[(99 * sale_count + 99) // 100] AS p99
  FROM (SELECT branch_id, list(total ORDER BY total) AS totals FROM valid_sales GROUP BY branch_id)
)
SELECT ranked.*, sum(if(total > p90, total, 0))::DOUBLE / sum(total)::DOUBLE AS top_share
FROM ranked JOIN valid_sales USING (branch_id)
GROUP BY ALL
