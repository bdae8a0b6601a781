-- The daily funnel added up over each period.
WITH sums AS (
    SELECT if(grouping(branch_id) = 1, 'ALL', 'BRANCH') AS grain, days_back, branch_id,
        sum(reservations)::BIGINT AS reservations, sum(processed)::BIGINT AS processed,
        sum(customer_cancels)::BIGINT AS customer_cancels, sum(operator_cancels)::BIGINT AS operator_cancels,
        sum(no_shows)::BIGINT AS no_shows, sum(still_open)::BIGINT AS still_open,
        sum(offers)::BIGINT AS offers, sum(lost)::BIGINT AS lost
    FROM look_backs JOIN reservation_funnel ON handover_date BETWEEN since AND until
    GROUP BY days_back, ROLLUP (branch_id))
SELECT *, 100 * processed / reservations AS processed_pct, 100 * lost / reservations AS lost_pct FROM sums
