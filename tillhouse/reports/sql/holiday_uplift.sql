-- uses: valid_sales, trading_days, holidays
WITH sums AS (
  SELECT branch_id, sum(if(is_holiday, total, 0)) AS holiday,
    sum(if(NOT is_holiday AND isodow(dt) > 5, total, 0)) AS weekend,
    sum(if(NOT is_holiday AND isodow(dt) <= 5, total, 0)) AS work_day
  FROM (SELECT *, date_key IN (FROM holidays) AS is_holiday FROM valid_sales)
  SEMI JOIN trading_days USING (date_key)
  GROUP BY branch_id
)
SELECT branch_id, holiday::DOUBLE / 7 AS holiday_mean, weekend::DOUBLE / 23 AS weekend_mean,
  work_day::DOUBLE / 59 AS work_day_mean,
  holiday_mean / nullif((weekend + work_day)::DOUBLE / 82, 0) AS uplift
FROM sums
