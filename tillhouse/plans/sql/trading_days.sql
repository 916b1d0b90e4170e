-- The days of the trading period.
SELECT generate_series::DATE AS sale_day, strftime(sale_day, '%Y%m%d')::INTEGER AS date_key
FROM generate_series(DATE '2019-01-01', DATE '2019-03-30', INTERVAL 1 DAY)
