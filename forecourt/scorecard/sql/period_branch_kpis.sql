-- Listed branches ranked by revenue in each period.
SELECT days_back, scope AS branch_id,
    row_number() OVER (PARTITION BY days_back ORDER BY coalesce(sum(c.revenue_local), 0) DESC, scope)::INT AS place,
    count(day) AS active_days, coalesce(sum(c.handovers), 0)::BIGINT AS handovers,
    coalesce(sum(c.returns), 0)::BIGINT AS returns, coalesce(sum(c.revenue_local), 0) AS revenue_local,
    sum(c.revenue_local)::DOUBLE / nullif(sum(c.handovers), 0) AS ticket,
    coalesce(avg(100 * rented / nullif(fleet, 0)), 0) AS occupancy_pct,
    avg(available) AS mean_available, avg(available_net) AS mean_available_net, avg(pending) AS mean_pending
FROM scorecard_scopes LEFT JOIN daily_close c ON c.branch_id = scope AND day BETWEEN since AND until
WHERE grain = 'BRANCH' GROUP BY days_back, scope
