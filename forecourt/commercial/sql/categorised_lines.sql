-- Live dollar lines with a known code on rentals that have a handover date.
SELECT contract_id, charge_code, category, coalesce(amount, 0)::DECIMAL(28, 2) AS amount, handover_date
FROM live_rental_lines l JOIN current_rentals USING (contract_id)
WHERE l.currency = 'USD' AND category IS NOT NULL AND handover_date IS NOT NULL
