-- The live lines of rentals and reservations together.
WITH lines AS (
    SELECT 'RENTAL' AS document_kind, contract_id AS document_id, * FROM live_rental_lines
    UNION ALL BY NAME
    SELECT 'RESERVATION' AS document_kind, reservation_id AS document_id, 0 AS serial_no, *
    FROM live_reservation_lines)
SELECT document_kind, document_id, bucket, line_pos, serial_no, revision, charge_code, category, confirmed,
    quantity, currency, amount, if(currency = 'USD', amount, NULL) AS amount_usd,
    round(amount_local) AS amount_cop
FROM lines
