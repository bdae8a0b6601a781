-- Ticket, yield and growth on the year before.
WITH closes AS (
    SELECT *, day BETWEEN since AND until AS recent, day + 365 BETWEEN since AND until AS earlier
    FROM scorecard_scopes LEFT JOIN daily_close ON day <= until AND (grain = 'ALL' OR branch_id = scope))
SELECT days_back, grain, scope AS branch_id,
    coalesce(sum(c.revenue_local) FILTER (recent), 0) AS revenue_local,
    (sum(c.revenue_local) FILTER (recent))::DOUBLE / nullif(sum(handovers) FILTER (recent), 0) AS ticket,
    (sum(c.revenue_local) FILTER (recent))::DOUBLE / nullif(sum(fleet) FILTER (recent), 0) AS yield_local,
    (sum(c.revenue_local) FILTER (earlier))::DOUBLE / nullif(sum(fleet) FILTER (earlier), 0) AS prior_yield,
    100 * (nullif(yield_local, 0) / nullif(prior_yield, 0) - 1) AS growth_pct,
    CASE WHEN growth_pct IS NULL THEN 'gray' WHEN round(growth_pct, 10) >= 0 THEN 'green'
        WHEN round(growth_pct, 10) >= -5 THEN 'yellow' ELSE 'red' END AS growth_light
FROM closes c GROUP BY days_back, grain, scope
