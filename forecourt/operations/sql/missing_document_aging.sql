-- Missing documents by branch and age band.
SELECT branch_id,
    CASE WHEN age_days <= 1 THEN '0-1' WHEN age_days <= 3 THEN '2-3' WHEN age_days <= 7 THEN '4-7'
        WHEN age_days <= 14 THEN '8-14' WHEN age_days <= 30 THEN '15-30' ELSE '30+' END AS age_band,
    count(*) AS entries, count(*) FILTER (severity IN ('ALTA', 'CRITICA')) AS severe,
    count(*) FILTER (status = 'ESCALADO') AS escalated, count(*) FILTER (age_days > 7) AS overdue
FROM ops_logs WHERE log_kind = 'missing_document' GROUP BY ALL
