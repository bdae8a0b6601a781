-- Every fleet vehicle's status on each day from July to September 2026.
WITH days AS (SELECT day FROM all_days WHERE day BETWEEN DATE '2026-07-01' AND DATE '2026-09-30'),
cells AS (
    SELECT vehicle_id, unnest((SELECT list(day) FROM days)) AS day, branch_id, fleet_class
    FROM vehicles WHERE in_fleet AND vehicle_id <> 99999999),
on_road AS (
    SELECT vehicle_id, day, contract_id, advisor_id, reservation_id
    FROM current_rentals JOIN days ON day BETWEEN handover_date AND coalesce(return_date, DATE '2026-08-15')
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, day ORDER BY contract_id) = 1),
booked AS (
    SELECT branch_id, vehicle_class AS fleet_class, day, min(reservation_id) AS lowest
    FROM current_reservations JOIN days ON day BETWEEN handover_date AND coalesce(return_date, DATE '2030-12-31')
    WHERE status = 'Open' GROUP BY ALL),
joined AS (
    SELECT cells.*, contract_id, advisor_id, manual_status,
        if(reservation_id > 0, reservation_id, lowest) AS reservation_id
    FROM cells
    LEFT JOIN on_road USING (vehicle_id, day)
    LEFT JOIN booked USING (branch_id, fleet_class, day)
    LEFT JOIN manual_status_merge USING (vehicle_id, day))
SELECT vehicle_id, day, branch_id, fleet_class,
    CASE WHEN manual_status IS NOT NULL THEN manual_status WHEN contract_id IS NOT NULL THEN 'RENTADO'
        WHEN reservation_id IS NOT NULL THEN 'RESERVADO' ELSE 'DISPONIBLE' END AS status,
    CASE WHEN manual_status IS NOT NULL THEN 'MANUAL' WHEN status = 'DISPONIBLE' THEN 'DEFAULT'
        ELSE 'AUTO' END AS origin,
    contract_id, advisor_id, reservation_id
FROM joined
