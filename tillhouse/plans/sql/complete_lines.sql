-- The data lines that have every kept value, with their time of sale if it is valid.
-- uses: typed_lines
SELECT *,
  CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        AND NOT ends_with(sale_date, '/0000')
        AND regexp_full_match(sale_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
       THEN try_strptime(sale_date || ' ' || sale_time, '%m/%d/%Y %H:%M') END AS dt
FROM typed_lines
WHERE COLUMNS(*) IS NOT NULL
