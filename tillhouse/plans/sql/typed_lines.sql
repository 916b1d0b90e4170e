-- The data lines of the till files, split into cells and typed.
WITH split AS (
  SELECT file_id,
    [nullif(regexp_replace(cell, '^"(.*)"$', '\1'), '')
     FOR cell IN regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1)] AS cells
  FROM till_lines
  WHERE line_no != 1 AND trim(line, ' ') != ''
), shaped AS (
  SELECT *,
    [if(regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), cell, NULL)
     FOR cell IN cells] AS numbers
  FROM split
)
SELECT file_id, cells[1] AS invoice, cells[2] AS branch, cells[3] AS city,
  cells[4] AS customertype, cells[5] AS gender, cells[6] AS productline,
  try_cast(numbers[7] AS DECIMAL(20, 2)) AS unitprice,
  try_cast(if(contains(numbers[8], '.'), NULL, numbers[8]) AS INTEGER) AS quantity,
  try_cast(numbers[9] AS DECIMAL(20, 4)) AS tax,
  cells[11] AS sale_date, cells[12] AS sale_time, cells[13] AS paymenttype,
  try_cast(try_cast(numbers[17] AS DECIMAL(20, 1)) AS DECIMAL(3, 1)) AS rating
FROM shaped
