-- The airport desks' search: last year's web and broker contracts whose number contains 17.
SELECT contract_id, row_number() OVER (ORDER BY handover_date DESC, contract_id)::INT AS place,
    branch_id, handover_date, channel, total_usd
FROM billable_contracts JOIN contract_channels USING (contract_id) JOIN branches USING (branch_id)
WHERE branch_kind = 'Airport' AND handover_date BETWEEN DATE '2025-08-15' AND DATE '2026-08-15'
    AND channel IN ('WEB', 'BRK') AND contract_id::VARCHAR LIKE '%17%'
QUALIFY place <= 25
