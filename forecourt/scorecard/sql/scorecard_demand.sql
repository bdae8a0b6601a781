-- Served, lost and cancelled shares with their lights.
SELECT days_back, grain, scope AS branch_id, count(reservation_id) AS reservations,
    100 * count(*) FILTER (status = 'Processed' AND outcome = 'served')
        / nullif(count(reservation_id), 0) AS served_pct,
    CASE WHEN served_pct IS NULL THEN 'gray' WHEN served_pct >= 95 THEN 'green'
        WHEN served_pct >= 92 THEN 'yellow' ELSE 'red' END AS served_light,
    100 * (count(*) FILTER (status = 'Cancelled' AND outcome = 'operator_cancel') + count(*) FILTER (no_show = 1))
        / nullif(count(reservation_id), 0) AS lost_pct,
    CASE WHEN lost_pct IS NULL THEN 'gray' WHEN lost_pct <= 3 THEN 'green'
        WHEN lost_pct <= 5 THEN 'yellow' ELSE 'red' END AS lost_light,
    100 * count(*) FILTER (cancelled = 1)
        / nullif(count(*) FILTER (status IN ('Processed', 'Cancelled') OR no_show = 1), 0) AS cancel_pct,
    CASE WHEN cancel_pct IS NULL THEN 'gray' WHEN cancel_pct <= 4 THEN 'green'
        WHEN cancel_pct <= 6 THEN 'yellow' ELSE 'red' END AS cancel_light
FROM scorecard_scopes
LEFT JOIN current_reservations r
    ON handover_date BETWEEN since AND until AND (grain = 'ALL' OR r.branch_id = scope)
GROUP BY days_back, grain, scope
