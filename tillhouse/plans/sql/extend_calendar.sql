-- uses: dim_calendar, utc_orders
SELECT id, date, day, week_number, month, year, id NOT BETWEEN 20190101 AND 20190330 AS added,
  count(order_id) AS order_count
FROM dim_calendar LEFT JOIN utc_orders ON date_key = id AND dt <= TIMESTAMP '2019-03-31'
GROUP BY ALL
