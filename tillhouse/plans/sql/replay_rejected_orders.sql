-- uses: judged_orders
SELECT date_key,
  count(*) FILTER (reasons = '' AND dt <= TIMESTAMP '2019-03-01') AS first_facts,
  count(*) FILTER (reasons = '' AND dt > TIMESTAMP '2019-03-01') AS promoted,
  count(*) FILTER (reasons != '') AS still_rejected,
  coalesce(sum(gross) FILTER (reasons = ''), 0)::DECIMAL(38, 4) AS revenue
FROM judged_orders
GROUP BY date_key
