-- Utilization, sold-out days and under-used days with their lights.
WITH days AS (
    SELECT days_back, grain, scope, day, sum(rented) AS rented, sum(fleet) AS fleet, sum(available_net) AS free
    FROM scorecard_scopes
    LEFT JOIN daily_close ON day BETWEEN since AND until AND (grain = 'ALL' OR branch_id = scope)
    GROUP BY ALL)
SELECT days_back, grain, scope AS branch_id, count(day) AS data_days,
    100 * sum(rented) / nullif(sum(fleet), 0) AS utilization_pct,
    CASE WHEN utilization_pct IS NULL THEN 'gray' WHEN utilization_pct BETWEEN 80 AND 88 THEN 'green'
        WHEN utilization_pct BETWEEN 70 AND 92 THEN 'yellow' ELSE 'red' END AS utilization_light,
    sum((free = 0)::INT) * 30 / (days_back + 1) AS sold_out_days,
    CASE WHEN sold_out_days IS NULL THEN 'gray' WHEN sold_out_days <= 4 THEN 'green'
        WHEN sold_out_days <= 7 THEN 'yellow' ELSE 'red' END AS sold_out_light,
    sum((10 * rented < 7 * fleet)::INT) * 30 / (days_back + 1) AS underused_days,
    CASE WHEN underused_days IS NULL THEN 'gray' WHEN underused_days <= 6 THEN 'green'
        WHEN underused_days <= 10 THEN 'yellow' ELSE 'red' END AS underused_light
FROM days GROUP BY days_back, grain, scope
