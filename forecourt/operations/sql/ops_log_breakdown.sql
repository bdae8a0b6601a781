-- The five case logs along each dimension.
WITH views AS (
    SELECT *, unnest(['all', 'topic', 'severity', 'status', 'branch', 'month']) AS dimension,
        unnest([NULL, topic, severity, status, branch_id::VARCHAR, strftime(entry_date, '%Y-%m')]) AS value
    FROM ops_logs WHERE log_kind IN ('issue', 'incident', 'transfer', 'ticket', 'missing_document'))
SELECT log_kind, dimension, value, count(*) AS entries,
    count(*) FILTER (CASE log_kind
        WHEN 'issue' THEN status = 'ABIERTA'
        WHEN 'incident' THEN status <> 'CERRADO'
        WHEN 'transfer' THEN status IN ('SOLICITADO', 'APROBADO', 'EN_TRANSITO')
        WHEN 'ticket' THEN status NOT IN ('RESUELTO', 'CERRADO')
        ELSE status <> 'SUBSANADO' END) AS open_entries,
    count(*) FILTER (CASE
        WHEN log_kind IN ('issue', 'missing_document') THEN severity IN ('ALTA', 'CRITICA')
        WHEN log_kind = 'incident' THEN severity = 'CRITICA'
        ELSE severity = 'URGENTE' END) AS severe,
    count(*) FILTER (status IN ('ESCALADA', 'ESCALADO')) AS escalated,
    count(*) FILTER (breached = 1) AS breaches, 100 * breaches / count(*) AS breach_pct,
    sum(cost_local) AS cost_local
FROM views GROUP BY log_kind, dimension, value
