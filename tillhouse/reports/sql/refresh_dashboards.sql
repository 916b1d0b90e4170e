-- uses: load_star_schema, holidays
WITH labelled AS (
  FROM (
    SELECT date_key // 100 AS month, quantity, total, rating, 'all' AS overview,
      dt::DATE::VARCHAR AS day, isodow(dt)::VARCHAR AS weekday, strftime(dt, '%H') AS hour,
      CASE WHEN date_key IN (FROM holidays) THEN 'holiday'
           WHEN isodow(dt) > 5 THEN 'weekend' ELSE 'work_day' END AS day_kind,
      city, branch, productline, paymenttype, customertype, gender
    FROM load_star_schema
  )
  UNPIVOT INCLUDE NULLS (name FOR panel IN (COLUMNS(* EXCLUDE (month, quantity, total, rating))))
)
SELECT month, panel, coalesce(name, '(unknown)') AS label, count(*) AS sale_count,
  sum(quantity)::BIGINT AS units, sum(total) AS revenue,
  sum(total)::DOUBLE / (sum(sum(total)) OVER (PARTITION BY month, panel))::DOUBLE AS revenue_share,
  sum(total)::DOUBLE / count(*) AS mean_total, sum(rating)::DOUBLE / count(*) AS mean_rating
FROM labelled
GROUP BY month, panel, label
