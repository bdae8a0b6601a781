-- Each invoice that shares its contract, with its siblings.
SELECT i.invoice_id, i.contract_id, i.total, count(*) + 1 AS invoice_count,
    list(o.invoice_id ORDER BY o.invoice_id) AS sibling_ids
FROM invoices i JOIN invoices o ON o.contract_id = i.contract_id AND o.invoice_id <> i.invoice_id
GROUP BY ALL
