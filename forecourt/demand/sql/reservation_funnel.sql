-- What became of the reservations of each branch and handover day.
SELECT branch_id, handover_date, count(*) AS reservations,
    count(*) FILTER (status = 'Processed' AND outcome = 'served') AS processed,
    count(*) FILTER (status = 'Cancelled' AND outcome = 'customer_cancel') AS customer_cancels,
    count(*) FILTER (status = 'Cancelled' AND outcome = 'operator_cancel') AS operator_cancels,
    count(*) FILTER (no_show = 1) AS no_shows,
    count(*) FILTER (status = 'Open') AS still_open,
    count(*) FILTER (status = 'Offer') AS offers,
    customer_cancels + operator_cancels + no_shows AS lost,
    100 * processed / count(*) AS processed_pct, 100 * lost / count(*) AS lost_pct
FROM current_reservations WHERE handover_date IS NOT NULL GROUP BY branch_id, handover_date
