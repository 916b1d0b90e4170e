-- uses: utc_orders, holidays
WITH span AS (
  SELECT least(min(sale_day), DATE '2019-01-01') AS first_day,
    greatest(max(sale_day), DATE '2019-03-30') AS last_day
  FROM utc_orders
  WHERE dt <= TIMESTAMP '2019-03-31'
), days AS (
  SELECT first_day + unnest(range(last_day - first_day + 1))::INTEGER AS date FROM span
)
SELECT strftime(date, '%Y%m%d')::INTEGER AS id, date, date::VARCHAR AS ansi_date,
  isodow(date)::INTEGER AS day, week(date)::INTEGER AS week_number, month(date)::INTEGER AS month,
  isoyear(date)::INTEGER AS year, if(day <= 5, 1, 0) AS work_day, 1 - work_day AS weekend,
  if(id IN (FROM holidays), 1, 0) AS holiday
FROM days
