-- Revenue, fleet and lost reservations per year, branch and class.
WITH earned AS (
    SELECT year(handover_date)::INT AS year, branch_id, vehicle_class, count(*) AS n,
        sum(rental_days) AS days, sum(base_usd) AS base, sum(extras_usd) AS extras, sum(net_usd) AS net
    FROM dollar_contracts JOIN branches USING (branch_id)
    WHERE vehicle_class IS NOT NULL AND branch_name IS NOT NULL GROUP BY ALL)
SELECT year, branch_id, vehicle_class, coalesce(vehicles, 0) AS fleet, coalesce(n, 0) AS rentals,
    coalesce(days, 0)::BIGINT AS rented_days, coalesce(base, 0) AS base_usd, coalesce(extras, 0) AS extras_usd,
    coalesce(net, 0) AS net_usd,
    round(((base * 1000)::HUGEINT // nullif(days, 0))::DECIMAL(28, 0) * 0.001, 2) AS base_per_day,
    round(((net * 1000)::HUGEINT // vehicles)::DECIMAL(28, 0) * 0.001, 2) AS net_per_vehicle,
    coalesce(reservations - served, 0) AS lost_reservations
FROM earned
FULL JOIN (SELECT * FROM fleet_segments WHERE grain = 'BRANCH_CLASS') USING (year, branch_id, vehicle_class)
LEFT JOIN (SELECT * FROM segment_demand WHERE grain = 'BRANCH_CLASS') USING (year, branch_id, vehicle_class)
