-- Each contract's live rental and reservation lines in pesos.
WITH at_counter AS (
    SELECT *, (SELECT coalesce(sum(b.amount_local), 0) FROM booked_lines b
        WHERE b.contract_id = l.contract_id AND b.bucket = l.bucket AND b.charge_code = l.charge_code) AS prepaid
    FROM live_rental_lines l),
lines AS (
    SELECT *, 'RENTAL_COUNTER' AS line_source, amount_local - prepaid AS counter FROM at_counter
    UNION ALL BY NAME
    SELECT *, 'RESERVA_ONLINE' AS line_source, amount_local AS prepaid, 0 AS counter FROM booked_lines)
SELECT l.contract_id, line_source, bucket, line_pos, coalesce(serial_no, 0) AS serial_no, l.charge_code,
    if(category IS NULL, NULL, coalesce(d.description, 'Unconfirmed charge ' || l.charge_code)) AS description,
    quantity, l.currency, amount,
    round(((amount_local * 100000)::HUGEINT // (nullif(quantity, 0)::HUGEINT * 10000))::DECIMAL(28, 0) * 0.1)
        AS unit_cop,
    round(amount_local) AS amount_cop, round(prepaid) AS prepaid_cop, round(counter) AS counter_cop,
    round(amount_local::DECIMAL(28, 5) * (coalesce(r.vat_pct, 19) + 100) * 0.01) AS with_vat_cop,
    if(bucket = 'M', main_payment, secondary_payment) AS payment, party_name AS third_party
FROM lines l
LEFT JOIN current_rentals r ON r.contract_id = l.contract_id
LEFT JOIN parties ON party_id = agency_id AND party_kind = 'agency'
LEFT JOIN charge_descriptions d ON d.charge_code = l.charge_code
