-- The queue of open invoices.
SELECT invoice_id, contract_id, expected_cop, difference,
    CASE WHEN NOT known THEN 'UNKNOWN_CONTRACT' WHEN difference IS NULL THEN 'NO_DATA'
        WHEN abs(difference) <= 500 THEN 'MATCH' WHEN abs(difference) <= 5000 THEN 'OVER_TOLERANCE'
        ELSE 'SEVERE' END AS verdict,
    (return_date < DATE '2026-08-15') IS TRUE AS overdue,
    row_number() OVER (ORDER BY handover_date DESC NULLS LAST, captured_at DESC, invoice_id) AS place
FROM priced_invoices WHERE NOT finalized
