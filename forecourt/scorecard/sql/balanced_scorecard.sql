-- The nine scorecard figures of the airports in the last high season, with their lights.
WITH members AS (
    SELECT unnest(['BRANCH', 'ALL']) AS grain, unnest([branch_id, NULL]) AS scope, branch_id
    FROM branches WHERE branch_kind = 'Airport'),
bookings AS (SELECT * FROM current_reservations WHERE handover_date BETWEEN DATE '2025-11-15' AND DATE '2026-02-28'),
days AS (
    SELECT grain, scope, day, day BETWEEN DATE '2025-11-15' AND DATE '2026-02-28' AS recent,
        day + 365 BETWEEN DATE '2025-11-15' AND DATE '2026-02-28' AS earlier,
        sum(rented) AS rented, sum(fleet) AS fleet, sum(available_net) AS free, sum(handovers) AS handovers,
        sum(revenue_local) AS revenue
    FROM members LEFT JOIN daily_close USING (branch_id) GROUP BY ALL),
demand AS (
    SELECT grain, scope,
        100 * count(*) FILTER (status = 'Processed' AND outcome = 'served')
            / nullif(count(reservation_id), 0) AS served_pct,
        100 * (count(*) FILTER (status = 'Cancelled' AND outcome = 'operator_cancel') + count(*) FILTER (no_show = 1))
            / nullif(count(reservation_id), 0) AS lost_pct,
        100 * count(*) FILTER (cancelled = 1)
            / nullif(count(*) FILTER (status IN ('Processed', 'Cancelled') OR no_show = 1), 0) AS cancel_pct
    FROM members LEFT JOIN bookings USING (branch_id) GROUP BY ALL),
supply AS (
    SELECT grain, scope,
        100 * sum(rented) FILTER (recent) / nullif(sum(fleet) FILTER (recent), 0) AS utilization_pct,
        sum((free = 0)::INT) FILTER (recent) * 30 / 106 AS sold_out_days,
        sum((10 * rented < 7 * fleet)::INT) FILTER (recent) * 30 / 106 AS underused_days,
        (sum(revenue) FILTER (recent))::DOUBLE / nullif(sum(handovers) FILTER (recent), 0) AS ticket,
        (sum(revenue) FILTER (recent))::DOUBLE / nullif(sum(fleet) FILTER (recent), 0) AS yield_local,
        100 * (nullif(yield_local, 0)
            / nullif((sum(revenue) FILTER (earlier))::DOUBLE / nullif(sum(fleet) FILTER (earlier), 0), 0) - 1)
            AS growth_pct
    FROM days GROUP BY grain, scope),
figures AS (
    SELECT * FROM (SELECT * FROM demand NATURAL JOIN (SELECT * EXCLUDE (scope), scope AS own FROM supply)
        WHERE scope IS NOT DISTINCT FROM own)
    UNPIVOT INCLUDE NULLS (value FOR kpi IN (served_pct, lost_pct, cancel_pct, utilization_pct, sold_out_days,
        underused_days, ticket, yield_local, growth_pct))),
goals (kpi, green_from, green_to, yellow_from, yellow_to) AS (VALUES
    ('served_pct', 95, 1e300, 92, 1e300), ('lost_pct', 0, 3, 0, 5), ('cancel_pct', 0, 4, 0, 6),
    ('utilization_pct', 80, 88, 70, 92), ('sold_out_days', 0, 4, 0, 7), ('underused_days', 0, 6, 0, 10),
    ('growth_pct', 0, 1e300, -5, 1e300))
SELECT grain, scope AS branch_id, kpi, value,
    CASE WHEN green_from IS NULL THEN NULL WHEN value IS NULL THEN 'gray'
        WHEN round(value, 10) BETWEEN green_from AND green_to THEN 'green'
        WHEN round(value, 10) BETWEEN yellow_from AND yellow_to THEN 'yellow' ELSE 'red' END AS light
FROM figures LEFT JOIN goals USING (kpi)
