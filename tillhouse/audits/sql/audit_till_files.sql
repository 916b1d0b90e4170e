WITH lines AS (
  SELECT *, line_no != 1 AND trim(line, ' ') != '' AS is_data,
    1 + list_sum([len(string_split(part, ',')) - 1
                  FOR part, place IN string_split(line, '"') IF place % 2 = 1]) AS cells
  FROM till_lines
), traced AS (
  SELECT *, min(file_id) FILTER (is_data) OVER (PARTITION BY line) AS first_file FROM lines
)
SELECT file_id,
  bool_or(line_no = 1 AND regexp_replace(line, '^\x{FEFF}', '') =
    'Invoice ID,Branch,City,Customer type,Gender,Product line,Unit price,Quantity,Tax 5%,Total,'
    || 'Date,Time,Payment,cogs,gross margin percentage,gross income,Rating') AS header_ok,
  count(*) FILTER (is_data) AS data_lines,
  count(*) FILTER (line_no != 1 AND NOT is_data) AS blank_lines,
  count(*) FILTER (is_data AND cells < 17) AS short_lines,
  count(*) FILTER (is_data AND cells > 17) AS long_lines,
  count(*) FILTER (is_data AND first_file < file_id) AS resent_lines
FROM traced
GROUP BY file_id
