-- At each grain, the fifteen busy segments with the lowest share served.
SELECT grain,
    row_number() OVER (PARTITION BY grain ORDER BY served_pct, year, branch_id, vehicle_class)::INT AS place,
    year, branch_id, vehicle_class, reservations, served, served_pct
FROM segment_demand WHERE grain <> 'YEAR' AND reservations >= 50
QUALIFY place <= 15
