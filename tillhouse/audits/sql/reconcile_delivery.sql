-- uses: timed_rows, utc_orders
WITH delivered AS (
  SELECT invoice, dt, list_sort(list(DISTINCT concat(quantity, '/', tax))) AS delivered_versions
  FROM timed_rows
  WHERE invoice IS NOT NULL AND dt IS NOT NULL
  GROUP BY ALL
), kept AS (
  SELECT invoice, dt, list_sort(list(DISTINCT concat(quantity, '/', tax))) AS stored_versions
  FROM utc_orders
  GROUP BY ALL
)
SELECT strftime(dt, '%Y%m%d')::INTEGER AS date_key,
  count(*) FILTER (stored_versions IS NULL) AS delivered_only,
  count(*) FILTER (delivered_versions IS NULL) AS stored_only,
  count(*) FILTER (delivered_versions = stored_versions) AS agreeing,
  count(*) FILTER (delivered_versions != stored_versions) AS differing
FROM delivered FULL JOIN kept USING (invoice, dt)
GROUP BY ALL
