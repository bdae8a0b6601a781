-- All-time business and today's occupancy of every branch.
WITH business AS (
    SELECT branch_id, count(contract_id) AS rentals, coalesce(sum(revenue_local), 0) AS revenue_local,
        coalesce(sum(live_revenue_local), 0) AS live_revenue_local
    FROM branches LEFT JOIN contract_revenue USING (branch_id) GROUP BY ALL),
owned AS (
    SELECT branch_id, count(*) FILTER (in_fleet) AS fleet, count(*) FILTER (in_fleet AND on_rent = 1) AS on_rent
    FROM branches LEFT JOIN vehicles USING (branch_id) GROUP BY ALL)
SELECT branch_id, branch_name, rentals, revenue_local, live_revenue_local, fleet, on_rent,
    coalesce(100 * on_rent / nullif(fleet, 0), 0) AS occupancy_pct
FROM branches JOIN business USING (branch_id) JOIN owned USING (branch_id)
