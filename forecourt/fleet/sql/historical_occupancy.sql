-- The vehicles stationed at each branch on each day, by category, and how many of them a rental covered.
WITH covered AS (
    SELECT DISTINCT vehicle_id, day, true AS is_rented
    FROM current_rentals JOIN all_days ON day BETWEEN handover_date AND coalesce(return_date, DATE '2026-08-15'))
SELECT branch_id, category, day, count(*) AS fleet, count(is_rented) AS rented, fleet - rented AS available,
    100.0 * rented / fleet AS occupancy_pct
FROM vehicle_stations LEFT JOIN covered USING (vehicle_id, day)
GROUP BY branch_id, category, day
