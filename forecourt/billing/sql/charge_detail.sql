-- Each contract's live rental and reservation lines, split into prepaid and counter money.
WITH at_counter AS (
    SELECT l.*, r.vat_pct, r.agency_type,
        (SELECT coalesce(sum(b.amount), 0) FROM booked_lines b
            WHERE b.contract_id = l.contract_id AND b.bucket = l.bucket AND b.charge_code = l.charge_code
        ) AS prepaid,
        CASE WHEN r.reservation_id > 0 THEN EXISTS (SELECT 1 FROM booked_lines b
            WHERE b.contract_id = l.contract_id AND b.charge_code = l.charge_code)::INT END AS matched
    FROM live_rental_lines l LEFT JOIN current_rentals r USING (contract_id)),
lines AS (
    SELECT *, 'RENTAL_COUNTER' AS line_source, amount - prepaid AS counter,
        if(matched = 1, 'COUNTER_CON_RESERVA', 'COUNTER_AGREGADO') AS origin,
        CASE WHEN bucket <> 'M' THEN 'COUNTER' WHEN agency_type = 'Wholesaler' THEN 'TERCERO'
            ELSE 'MAIN' END AS payer
    FROM at_counter
    UNION ALL BY NAME
    SELECT *, 'RESERVA_ONLINE' AS line_source, amount AS prepaid, 0 AS counter, 1 AS matched,
        'RESERVA' AS origin, 'RESERVA' AS payer
    FROM booked_lines)
SELECT contract_id, line_source, bucket, line_pos, coalesce(serial_no, 0) AS serial_no, charge_code,
    category, currency,
    if(currency = 'USD', amount, NULL) AS amount_usd,
    if(currency = 'USD', prepaid, NULL)::DECIMAL(28, 2) AS prepaid_usd,
    if(currency = 'USD', counter, NULL)::DECIMAL(28, 2) AS counter_usd,
    round(amount_usd::DECIMAL(28, 2) * (coalesce(vat_pct, 19) + 100) * 0.01, 2) AS with_vat_usd,
    matched AS matches_reservation, origin, payer
FROM lines
