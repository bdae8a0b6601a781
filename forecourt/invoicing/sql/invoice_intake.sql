-- The verdict on each new invoice.
SELECT post_id, contract_id, invoice_no, total,
    round((total::DECIMAL(28, 2) * 100000)::BIGINT // 119 * 0.001, 2) AS base, total - base AS vat,
    prepaid_amount > 0 AS prepaid,
    CASE WHEN total <= 0 THEN 'BAD_TOTAL'
        WHEN contract_id IS NULL THEN 'BAD_CONTRACT'
        WHEN contract_id IN (SELECT contract_id FROM invoices) THEN 'ALREADY_INVOICED'
        WHEN row_number() OVER (PARTITION BY contract_id, total > 0 ORDER BY posted_at, post_id) > 1
            THEN 'ALREADY_INVOICED'
        ELSE 'ACCEPTED' END AS verdict
FROM invoice_forms WHERE form_action = 'create'
