-- The latest rate on or before each invoice's local day of capture.
SELECT invoice_id, local_day, day AS rate_day, rate
FROM (SELECT invoice_id, (captured_at - INTERVAL 5 HOUR)::DATE AS local_day FROM invoices)
ASOF LEFT JOIN daily_fx_rates ON local_day >= day
