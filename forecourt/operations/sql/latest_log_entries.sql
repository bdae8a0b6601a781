-- The 500 most pressing entries of each log at the airports.
SELECT entry_id, log_kind,
    row_number() OVER (PARTITION BY log_kind ORDER BY
        if(log_kind = 'missing_document', age_days, NULL) DESC NULLS LAST,
        if(log_kind = 'missing_document', NULL, entry_date) DESC, entry_id DESC)::INT AS place,
    entry_date, b.branch_name, d.branch_name AS to_branch_name, plate, party_name AS staff_name,
    topic, severity, status, note
FROM ops_logs l
JOIN branches b ON b.branch_id = l.branch_id
LEFT JOIN branches d ON d.branch_id = if(log_kind = 'transfer', to_branch_id, NULL)
LEFT JOIN vehicles v ON v.vehicle_id = l.vehicle_id
LEFT JOIN parties ON party_id = staff_id AND party_kind = 'advisor'
WHERE (log_kind <> 'transfer' OR d.branch_id IS NOT NULL) AND 'Airport' IN (b.branch_kind, d.branch_kind)
QUALIFY place <= 500
