-- Each branch's days with any activity.
WITH leaving AS (
    SELECT branch_id, handover_date AS day, count(*) AS n, sum(revenue_local) AS issued,
        sum(live_revenue_local) AS live
    FROM contract_revenue GROUP BY ALL),
coming_back AS (
    SELECT return_branch_id AS branch_id, return_date AS day, count(*) AS n FROM current_rentals GROUP BY 1, 2),
on_road AS (
    SELECT v.branch_id, day, count(DISTINCT vehicle_id) AS n
    FROM current_rentals JOIN vehicles v USING (vehicle_id)
    JOIN all_days ON day BETWEEN handover_date AND coalesce(return_date, DATE '2026-08-15')
    WHERE in_fleet GROUP BY ALL),
booked AS (
    SELECT branch_id, day, count(*) AS n
    FROM current_reservations
    JOIN all_days ON day BETWEEN handover_date AND coalesce(return_date, DATE '2030-12-31')
    WHERE status = 'Open' GROUP BY ALL),
owned AS (SELECT branch_id, count(*) AS n FROM vehicles WHERE in_fleet GROUP BY ALL)
SELECT branch_id, day, coalesce(leaving.n, 0) AS handovers, coalesce(coming_back.n, 0) AS returns,
    coalesce(issued, 0) AS revenue_local, coalesce(live, 0) AS live_revenue_local,
    coalesce(owned.n, 0) AS fleet, coalesce(on_road.n, 0) AS rented, coalesce(booked.n, 0) AS pending,
    greatest(0, fleet - rented) AS available, greatest(0, fleet - rented - pending) AS available_net
FROM leaving
FULL JOIN coming_back USING (branch_id, day)
FULL JOIN on_road USING (branch_id, day)
FULL JOIN booked USING (branch_id, day)
LEFT JOIN owned USING (branch_id)
WHERE branch_id IS NOT NULL AND day IS NOT NULL
