-- The unresolved missing documents after follow-ups on 2026-07-01 and 2026-08-15, with an age limit of seven days.
WITH cases AS (
    SELECT *, CASE WHEN status = 'ESCALADO' THEN NULL
        WHEN DATE '2026-07-01' - entry_date > 7 THEN DATE '2026-07-01'
        WHEN DATE '2026-08-15' - entry_date > 7 THEN DATE '2026-08-15' END AS escalated_on
    FROM ops_logs
    WHERE log_kind = 'missing_document' AND entry_date <= DATE '2026-08-15' AND status IS DISTINCT FROM 'SUBSANADO'),
partner AS (SELECT * FROM parties WHERE party_kind = 'partner' AND party_id > 0),
advisor AS (SELECT * FROM parties WHERE party_kind = 'advisor')
SELECT entry_id, entry_date, c.contract_id, topic,
    if(escalated_on IS NULL, coalesce(c.status, 'PENDIENTE'), 'ESCALADO') AS status,
    DATE '2026-08-15' - entry_date AS age_days, escalated_on, branch_name, customer_id,
    partner.party_name AS customer_name, advisor.party_name AS staff_name
FROM cases c
LEFT JOIN branches b ON b.branch_id = c.branch_id
LEFT JOIN current_rentals r ON r.contract_id = c.contract_id
LEFT JOIN partner ON partner.party_id = customer_id
LEFT JOIN advisor ON advisor.party_id = staff_id
