-- Demand and yield figures for every branch and class.
SELECT unnest(['net_per_vehicle', 'occupancy_pct']) AS figure, branch_id, vehicle_class,
    unnest([net_per_vehicle, occupancy_pct]) AS value
FROM segment_yield
UNION ALL
SELECT unnest(['served_pct', 'cancel_rate_pct']), branch_id, vehicle_class, unnest([served_pct, cancel_rate_pct])
FROM multi_year_demand WHERE grain = 'BRANCH_CLASS'
