-- The contracts with several invoices.
SELECT contract_id, count(*) AS invoice_count, min(invoice_id) AS first_invoice_id,
    max(invoice_id) AS last_invoice_id, sum(total) AS billed, sum(total) FILTER (turn > 1) AS billed_again
FROM (SELECT *, row_number() OVER (PARTITION BY contract_id ORDER BY invoice_id) AS turn FROM invoices)
WHERE contract_id IS NOT NULL GROUP BY contract_id HAVING count(*) > 1
