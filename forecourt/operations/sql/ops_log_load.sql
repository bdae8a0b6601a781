-- Every entry with its defaults and whether it could be stored.
SELECT entry_id, log_kind, entry_date, branch_id, coalesce(status, default_status) AS status,
    if(log_kind = 'ticket', coalesce(breached, 0), breached) AS breached,
    CASE WHEN default_status IS NULL THEN 'UNKNOWN_KIND'
        WHEN log_kind = 'checklist' AND branch_id IS NULL THEN 'NO_BRANCH'
        WHEN log_kind = 'transfer' AND vehicle_id IS NULL THEN 'NO_VEHICLE'
        ELSE 'STORED' END AS verdict
FROM ops_logs
LEFT JOIN (VALUES ('issue', 'ABIERTA'), ('incident', 'ABIERTO'), ('ticket', 'ABIERTO'), ('checklist', 'COMPLETO'),
    ('transfer', 'SOLICITADO'), ('missing_document', 'PENDIENTE')) t(log_kind, default_status) USING (log_kind)
