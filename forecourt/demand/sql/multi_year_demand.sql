-- The segment outcomes with all years added up.
WITH sums AS (
    SELECT replace(grain, 'YEAR', 'ALL') AS grain, branch_id, vehicle_class,
        sum(reservations)::BIGINT AS reservations, sum(served)::BIGINT AS served,
        sum(customer_cancel)::BIGINT AS customer_cancel, sum(no_show)::BIGINT AS no_show,
        sum(operator_cancel)::BIGINT AS operator_cancel
    FROM segment_demand GROUP BY ALL)
SELECT *, round(100000 * served // reservations * 0.001, 2) AS served_pct,
    round(100000 * (reservations - served) // reservations * 0.001, 2) AS cancel_rate_pct
FROM sums
