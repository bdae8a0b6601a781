-- All branches together by day and by month.
WITH closes AS (SELECT *, sum(rented) OVER (PARTITION BY day) AS rented_that_day FROM daily_close),
scoped AS (
    SELECT 'DAY' AS grain, strftime(day, '%Y-%m-%d') AS period, * FROM closes
    UNION ALL SELECT 'MONTH', strftime(day, '%Y-%m'), * FROM closes)
SELECT grain, period, sum(handovers)::BIGINT AS handovers, sum(c.returns)::BIGINT AS returns,
    sum(c.revenue_local) AS revenue_local, sum(fleet)::BIGINT AS fleet_days, sum(rented)::BIGINT AS rented_days,
    sum(available)::BIGINT AS available_days, max(rented_that_day)::BIGINT AS peak_rented,
    100 * rented_days / nullif(fleet_days, 0) AS occupancy_pct,
    sum(c.revenue_local)::DOUBLE / nullif(fleet_days, 0) AS yield_local
FROM scoped c GROUP BY grain, period
