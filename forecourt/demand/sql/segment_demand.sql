-- Outcomes per year by named branch and reserved class, with their roll-ups.
SELECT ['BRANCH_CLASS', 'BRANCH', 'CLASS', 'YEAR'][grouping(branch_id, vehicle_class) + 1] AS grain,
    year, branch_id, vehicle_class, count(*) AS reservations,
    count(*) FILTER (outcome = 'served') AS served,
    count(*) FILTER (outcome = 'customer_cancel') AS customer_cancel,
    count(*) FILTER (outcome = 'no_show') AS no_show,
    count(*) FILTER (outcome = 'operator_cancel') AS operator_cancel,
    round(100000 * served // count(*) * 0.001, 2) AS served_pct,
    round(100000 * (count(*) - served) // count(*) * 0.001, 2) AS cancel_rate_pct
FROM finished_reservations JOIN branches USING (branch_id)
WHERE vehicle_class IS NOT NULL AND branch_name IS NOT NULL
GROUP BY year, CUBE (branch_id, vehicle_class)
