-- Net per vehicle and occupancy of each branch and class over its years with a fleet.
WITH sums AS (
    SELECT branch_id, vehicle_class, sum(fleet)::BIGINT AS vehicle_years,
        sum(rented_days)::BIGINT AS rented_days, sum(net_usd) AS net_usd
    FROM segment_kpis WHERE fleet > 0 GROUP BY ALL),
capacity AS (
    SELECT branch_id, vehicle_class, sum(days)::BIGINT AS days
    FROM dominant_segments JOIN service_years USING (vehicle_id, year) GROUP BY ALL)
SELECT branch_id, vehicle_class, vehicle_years, rented_days, coalesce(days, 0) AS fleet_days, net_usd,
    net_usd::DOUBLE / vehicle_years AS net_per_vehicle, 100 * rented_days / days AS occupancy_pct
FROM sums LEFT JOIN capacity USING (branch_id, vehicle_class)
