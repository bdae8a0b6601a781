-- Transfers for each ordered pair of listed branches.
SELECT o.branch_id AS origin_id, d.branch_id AS destination_id, o.branch_name AS origin_name,
    d.branch_name AS destination_name, count(*) AS transfers,
    count(*) FILTER (status = 'COMPLETADO') AS completed, sum(cost_local) AS cost_local,
    avg(duration_hours) AS mean_hours, avg(distance_km) AS mean_km
FROM ops_logs l JOIN branches o ON o.branch_id = l.branch_id JOIN branches d ON d.branch_id = l.to_branch_id
WHERE log_kind = 'transfer' GROUP BY ALL
