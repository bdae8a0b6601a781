-- Open reservations against free vehicles, from tomorrow to the end of next month.
WITH booked AS (
    SELECT branch_id, vehicle_class, day, count(*) AS reserved
    FROM current_reservations
    JOIN all_days ON day BETWEEN handover_date AND coalesce(return_date, DATE '2030-12-31')
    WHERE status = 'Open' AND branch_id IS NOT NULL AND vehicle_class IS NOT NULL
        AND day BETWEEN DATE '2026-08-16' AND DATE '2026-09-30'
    GROUP BY ALL),
counted AS (
    SELECT b.*, count(g.vehicle_id) AS fleet,
        count(*) FILTER (g.status IN ('DISPONIBLE', 'RESERVADO')) AS free_vehicles
    FROM booked b
    LEFT JOIN availability_grid g
        ON g.branch_id = b.branch_id AND g.fleet_class = b.vehicle_class AND g.day = b.day
    GROUP BY ALL)
SELECT *, greatest(0, reserved - free_vehicles) AS shortfall FROM counted
