-- uses: typed_lines, complete_lines
SELECT file_id, coalesce(clean, 0) AS clean_rows, data_lines - clean_rows AS quarantined_rows,
  coalesce(quantity, 0)::BIGINT AS units
FROM (SELECT file_id, count(*) AS data_lines FROM typed_lines GROUP BY file_id)
LEFT JOIN (
  SELECT file_id, count(*) AS clean, sum(quantity) AS quantity FROM complete_lines GROUP BY file_id
) USING (file_id)
