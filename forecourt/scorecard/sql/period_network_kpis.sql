-- The figures of all branches together in each period.
WITH closes AS (SELECT * FROM look_backs JOIN daily_close ON day BETWEEN since AND until),
days AS (SELECT days_back, day, sum(fleet) AS fleet, sum(rented) AS rented FROM closes GROUP BY ALL),
occupancy AS (
    SELECT days_back, avg(fleet) AS mean_fleet, avg(rented) AS mean_rented, max(rented)::BIGINT AS peak_rented,
        avg(100 * rented / greatest(fleet, 1)) AS occupancy_pct
    FROM days GROUP BY ALL)
SELECT days_back, count(DISTINCT day) AS active_days, count(DISTINCT branch_id)::INT AS active_branches,
    sum(c.handovers)::BIGINT AS handovers, sum(c.returns)::BIGINT AS returns,
    sum(c.revenue_local) AS revenue_local,
    sum(c.revenue_local)::DOUBLE / nullif(sum(c.handovers), 0) AS ticket,
    sum(c.returns) / nullif(sum(c.handovers), 0) AS returns_per_handover,
    sum(c.handovers) / count(DISTINCT day) AS handovers_per_day,
    mean_fleet, mean_rented, peak_rented, occupancy_pct,
    avg(100 * rented / nullif(fleet, 0)) AS branch_day_occupancy_pct,
    sum(pending) / count(DISTINCT day) AS pending_per_day,
    avg(available) AS mean_available, avg(available_net) AS mean_available_net
FROM closes c JOIN occupancy USING (days_back) GROUP BY ALL
