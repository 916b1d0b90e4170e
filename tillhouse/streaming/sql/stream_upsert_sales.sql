-- uses: storable_rows
SELECT invoice, dt, quantity, tax, received_at,
  count(*) OVER (PARTITION BY invoice, dt) AS deliveries
FROM storable_rows
QUALIFY row_number()
  OVER (PARTITION BY invoice, dt ORDER BY received_at DESC, quantity DESC, tax DESC) = 1
