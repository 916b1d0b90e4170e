-- Each pair of date and time text that names an instant in the standard or another known form.
SELECT sale_date, sale_time, sold_on + clock::TIME AS dt
FROM (
  SELECT DISTINCT sale_date, sale_time, trim(sale_date, ' ') AS d, trim(sale_time, ' ') AS t,
    CASE
      WHEN contains(d, '0000') THEN NULL
      WHEN regexp_full_match(d, '\d\d?/\d\d?/\d{4}') THEN try_strptime(d, '%m/%d/%Y')
      WHEN regexp_full_match(d, '\d{4}-\d\d-\d\d') THEN try_strptime(d, '%Y-%m-%d')
      WHEN regexp_full_match(d, '\d\d?\.\d\d?\.\d{4}') THEN try_strptime(d, '%d.%m.%Y')
      WHEN regexp_full_match(d, '\d\d?/\d\d?/\d\d')
        THEN try_strptime(d[:-3] || '20' || d[-2:], '%m/%d/%Y')
    END::DATE AS sold_on,
    CASE WHEN regexp_full_match(t, '([01]?\d|2[0-3])[:.][0-5]\d(:[0-5]\d)?')
      THEN date_trunc('minute', try_strptime(replace(t, '.', ':'), ['%H:%M', '%H:%M:%S']))
    END AS clock
  FROM till_rows
)
WHERE dt IS NOT NULL
