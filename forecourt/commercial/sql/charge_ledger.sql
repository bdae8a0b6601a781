-- Positive dollar lines of rentals with a handover and a plate.
SELECT d.contract_id, bucket, line_pos, serial_no, handover_date, r.branch_id, advisor_id, charge_code,
    CASE WHEN charge_code = 'T' THEN 'VENTAS' WHEN charge_code IN ('BF', 'LD', 'SL') THEN 'COBERTURAS'
        WHEN charge_code = 'Y' THEN 'TAX (Y)' ELSE 'ADICIONALES' END AS ledger_group,
    amount_usd, prepaid_usd, counter_usd,
    coalesce(round(amount_usd::DECIMAL(28, 2) * rate), 0) AS amount_cop,
    coalesce(round(prepaid_usd * rate), 0) AS prepaid_cop,
    coalesce(round(counter_usd * rate), 0) AS counter_cop,
    (charge_code IN ('AD', 'BF', 'LD', 'BS', 'UP', 'CS', 'BC', 'PF', 'SL')
        AND counter_usd > 0.01 AND prepaid_usd < 0.01) IS TRUE AS commissionable
FROM charge_detail d
JOIN current_rentals r USING (contract_id)
JOIN vehicles USING (vehicle_id)
LEFT JOIN daily_fx_rates ON day = handover_date
WHERE line_source = 'RENTAL_COUNTER' AND amount_usd > 0 AND handover_date IS NOT NULL
    AND trim(plate, ' ') <> ''
