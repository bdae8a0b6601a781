-- The true counts that the occupancy sketches estimate.
WITH days AS (
    SELECT branch_id, vehicle_id, day
    FROM current_rentals JOIN all_days ON day BETWEEN handover_date AND least(return_date, DATE '2026-08-15')
    WHERE vehicle_id <> 99999999),
scoped(grain, branch_id, period, vehicle_id, day) AS (
    SELECT 'BRANCH_MONTH', branch_id, strftime(day, '%Y-%m'), vehicle_id, day FROM days
    UNION ALL SELECT 'BRANCH_YEAR', branch_id, strftime(day, '%Y'), vehicle_id, day FROM days
    UNION ALL SELECT 'YEAR', NULL, strftime(day, '%Y'), vehicle_id, day FROM days)
SELECT grain, branch_id, period, count(*) AS car_days, count(DISTINCT (vehicle_id, day)) AS occupied,
    count(DISTINCT vehicle_id) AS vehicles
FROM scoped GROUP BY ALL
