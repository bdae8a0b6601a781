-- Transfers overall, by reason and by priority.
SELECT ['REASON', 'PRIORITY', 'ALL'][grouping(topic, severity)] AS grain, topic, severity,
    count(*) AS transfers, count(*) FILTER (status = 'COMPLETADO') AS completed, sum(cost_local) AS cost_local,
    avg(duration_hours) AS mean_hours, avg(distance_km) AS mean_km,
    count(*) FILTER (status IN ('SOLICITADO', 'APROBADO', 'EN_TRANSITO')) AS under_way
FROM ops_logs WHERE log_kind = 'transfer'
GROUP BY GROUPING SETS ((), topic, severity) HAVING count(*) > 0
