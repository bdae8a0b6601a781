-- What needs attention at each branch.
SELECT branch_id,
    count(*) FILTER (recent AND log_kind = 'incident' AND status <> 'CERRADO') AS open_incidents,
    count(*) FILTER (recent AND log_kind = 'issue' AND status <> 'RESUELTA') AS open_issues,
    count(*) FILTER (log_kind = 'missing_document' AND status <> 'SUBSANADO') AS missing_documents,
    count(*) FILTER (recent AND log_kind = 'ticket' AND breached = 1) AS sla_breaches
FROM (SELECT *, entry_date BETWEEN DATE '2026-07-16' AND DATE '2026-08-15' AS recent FROM ops_logs)
GROUP BY branch_id
