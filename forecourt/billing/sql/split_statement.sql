-- Each billable contract's lines by payer, and its footer.
WITH lines AS (
    SELECT d.*, r.main_payment, r.secondary_payment
    FROM charge_detail d
    SEMI JOIN billable_contracts USING (contract_id)
    JOIN current_rentals r USING (contract_id)
    WHERE line_source = 'RENTAL_COUNTER' AND d.currency = 'USD'),
headers AS (SELECT * FROM current_rentals SEMI JOIN billable_contracts USING (contract_id)),
footers(contract_id, row_kind, amount_usd) AS (
    SELECT contract_id, 'PREPAID', coalesce(sum(prepaid_usd), 0) FROM lines GROUP BY contract_id
    UNION ALL SELECT contract_id, 'COUNTER', coalesce(sum(counter_usd), 0) FROM lines GROUP BY contract_id
    UNION ALL SELECT contract_id, 'PREPAID_DISCOUNT', -discount_main FROM headers WHERE discount_main > 0
    UNION ALL
    SELECT contract_id, 'COUNTER_DISCOUNT', -discount_secondary FROM headers WHERE discount_secondary > 0
    UNION ALL SELECT contract_id, 'NET', net_usd FROM billable_contracts
    UNION ALL SELECT contract_id, 'VAT', vat_usd FROM billable_contracts
    UNION ALL SELECT contract_id, 'TOTAL', total_usd FROM billable_contracts)
SELECT contract_id, 'LINE' AS row_kind, bucket, line_pos, serial_no, charge_code,
    CASE WHEN prepaid_usd > 0 AND counter_usd > 0 THEN 'MIXTO' WHEN prepaid_usd > 0 THEN 'PREPAGO'
        WHEN counter_usd > 0 THEN 'COUNTER' ELSE '-' END AS split_label,
    coalesce(if(bucket = 'M', main_payment, secondary_payment), '-') AS payment,
    coalesce(amount_usd, 0) AS amount_usd
FROM lines
UNION ALL BY NAME SELECT * FROM footers
