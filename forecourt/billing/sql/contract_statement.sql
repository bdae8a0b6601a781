-- Each dollar contract's numbered lines and five total rows.
SELECT contract_id, 1 AS section,
    row_number() OVER (PARTITION BY contract_id ORDER BY bucket, line_pos, serial_no) AS line_no,
    'LINE' AS row_kind, charge_code, if(matches_reservation = 1, 'RESERVA', 'COUNTER') AS origin, amount_usd
FROM charge_detail SEMI JOIN dollar_contracts USING (contract_id)
WHERE line_source = 'RENTAL_COUNTER' AND currency = 'USD'
UNION ALL SELECT contract_id, 2, 0, 'GROSS', NULL, NULL, gross_usd FROM dollar_contracts
UNION ALL SELECT contract_id, 3, 0, 'DISCOUNT', NULL, NULL, -discount_usd FROM dollar_contracts
UNION ALL SELECT contract_id, 4, 0, 'NET', NULL, NULL, net_usd FROM dollar_contracts
UNION ALL SELECT contract_id, 5, 0, 'VAT', NULL, NULL, vat_usd FROM dollar_contracts
UNION ALL SELECT contract_id, 6, 0, 'TOTAL', NULL, NULL, total_usd FROM dollar_contracts
