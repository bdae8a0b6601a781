-- Billable contracts since invoicing became due that have no invoice.
SELECT contract_id, branch_id, advisor_id, handover_date, return_date, plate,
    round(total_usd * rate) AS total_cop
FROM contract_summary ANTI JOIN invoices USING (contract_id) LEFT JOIN daily_fx_rates ON day = handover_date
WHERE handover_date BETWEEN DATE '2026-06-01' AND DATE '2026-08-15' AND trim(plate, ' ') <> '' AND total_usd > 0
