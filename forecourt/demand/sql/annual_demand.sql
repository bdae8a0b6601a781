-- How each year's finished reservations ended.
SELECT year, count(*) AS reservations,
    count(*) FILTER (outcome = 'served') AS served,
    count(*) FILTER (outcome = 'customer_cancel') AS customer_cancel,
    count(*) FILTER (outcome = 'no_show') AS no_show,
    count(*) FILTER (outcome = 'operator_cancel') AS operator_cancel,
    round(100000 * served // count(*) * 0.001, 2) AS served_pct,
    round(100000 * customer_cancel // count(*) * 0.001, 2) AS customer_cancel_pct,
    round(100000 * count(*) FILTER (outcome = 'no_show') // count(*) * 0.001, 2) AS no_show_pct,
    round(100000 * operator_cancel // count(*) * 0.001, 2) AS operator_cancel_pct,
    round(100000 * (count(*) - served) // count(*) * 0.001, 2) AS cancel_rate_pct
FROM finished_reservations GROUP BY year
