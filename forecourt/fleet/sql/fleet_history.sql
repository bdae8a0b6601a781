-- Each vehicle's unbroken stays at one branch.
WITH stays AS (
    SELECT vehicle_id, min(day) AS from_day, max(day) AS to_day, branch_id, count(*) AS days
    FROM (
        SELECT *, day - CAST(row_number() OVER (PARTITION BY vehicle_id, branch_id ORDER BY day) AS INTEGER) AS stay
        FROM vehicle_stations)
    GROUP BY vehicle_id, branch_id, stay)
SELECT vehicle_id, from_day, to_day, branch_id,
    lag(branch_id) OVER (PARTITION BY vehicle_id ORDER BY from_day) AS previous_branch_id, days
FROM stays
