-- The last 30 days and the open alerts, as an administrator and a reader of the airports see them.
WITH airports AS (SELECT branch_id FROM branches WHERE branch_kind = 'Airport'),
pages AS (
    SELECT 'ADMIN' AS viewer, 'BRANCH' AS grain, branch_id AS scope FROM branches
    UNION ALL SELECT 'ADMIN', 'ALL', NULL
    UNION ALL SELECT 'AIRPORT', 'BRANCH', branch_id FROM airports
    UNION ALL SELECT DISTINCT 'AIRPORT', 'ALL', NULL FROM airports),
facts AS (
    SELECT *, branch_id IN (SELECT branch_id FROM airports) AS at_airport FROM (
        SELECT * FROM daily_close WHERE day BETWEEN DATE '2026-07-16' AND DATE '2026-08-15'
        UNION ALL BY NAME SELECT * FROM open_alerts))
SELECT viewer, grain, scope AS branch_id, coalesce(sum(revenue_local), 0) AS revenue_local,
    coalesce(sum(handovers), 0) AS handovers, coalesce(sum(returns), 0) AS returns,
    coalesce(avg(100 * rented / nullif(fleet, 0)), 0) AS occupancy_pct,
    coalesce(sum(open_incidents), 0) AS open_incidents, coalesce(sum(open_issues), 0) AS open_issues,
    coalesce(sum(missing_documents), 0) AS missing_documents, coalesce(sum(sla_breaches), 0) AS sla_breaches
FROM pages LEFT JOIN facts ON (grain = 'ALL' OR facts.branch_id = scope) AND (viewer = 'ADMIN' OR at_airport)
GROUP BY viewer, grain, scope
