-- Each invoice with its contract's total at the official rate of the handover day.
SELECT i.*, s.contract_id IS NOT NULL AS known, handover_date, return_date, total_usd, rate,
    round(total_usd * rate) AS expected_cop, total - expected_cop::DECIMAL(28, 0) AS difference
FROM invoices i
LEFT JOIN contract_summary s ON s.contract_id = i.contract_id
LEFT JOIN daily_fx_rates ON day = handover_date
