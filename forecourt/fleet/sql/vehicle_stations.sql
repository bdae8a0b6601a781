-- Each real vehicle's branch on each of its days in service: where it was last seen, else first seen, else its own.
WITH seen AS (
    SELECT vehicle_id, day, branch_id, row_number() OVER (PARTITION BY vehicle_id ORDER BY day, phase, number) AS turn
    FROM (
        SELECT vehicle_id, return_date AS day, 0 AS phase, contract_id AS number, return_branch_id AS branch_id
        FROM current_rentals WHERE (return_date < handover_date) IS NOT TRUE
        UNION ALL SELECT vehicle_id, entry_date, 1, entry_id, to_branch_id
        FROM ops_logs WHERE log_kind = 'transfer' AND status = 'COMPLETADO'
        UNION ALL SELECT vehicle_id, handover_date, 2, contract_id, branch_id FROM current_rentals)
    WHERE day <= DATE '2026-08-15' AND branch_id IS NOT NULL),
last_of_day AS (SELECT vehicle_id, day, arg_max(branch_id, turn) AS branch_id FROM seen GROUP BY vehicle_id, day),
serving AS (
    SELECT vehicle_id, category, branch_id, day
    FROM vehicles JOIN all_days ON day
        BETWEEN nullif(in_date, DATE '1899-12-31') AND least(nullif(out_date, DATE '1899-12-31'), DATE '2026-08-15')
    WHERE vehicle_id <> 99999999)
SELECT s.vehicle_id, s.category, s.day, coalesce(latest.branch_id, earliest.branch_id, s.branch_id) AS branch_id
FROM serving s
ASOF LEFT JOIN last_of_day latest ON s.vehicle_id = latest.vehicle_id AND s.day >= latest.day
LEFT JOIN (SELECT * FROM seen WHERE turn = 1) earliest ON s.vehicle_id = earliest.vehicle_id
