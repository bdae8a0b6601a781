-- Each rental's live secondary lines beside all current lines of its reservation.
WITH lines AS (
    SELECT 'counter' AS side, contract_id, charge_code, category, amount_local
    FROM live_rental_lines WHERE bucket = 'S'
    UNION ALL
    SELECT 'reserved', contract_id, charge_code, category, amount_local
    FROM current_rentals
    JOIN current_reservation_charges USING (reservation_id)
    LEFT JOIN charge_categories USING (charge_code)
    WHERE reservation_id > 0),
sides AS (
    SELECT side, contract_id, count(*) AS lines,
        string_agg(DISTINCT charge_code, ', ' ORDER BY charge_code) AS codes,
        string_agg(DISTINCT coalesce(category, 'OTROS'), ',' ORDER BY coalesce(category, 'OTROS')) AS categories,
        round(sum(amount_local)) AS cop
    FROM lines GROUP BY ALL)
SELECT r.contract_id,
    coalesce(c.lines, 0) AS counter_lines, c.codes AS counter_codes, c.categories AS counter_categories,
    c.cop AS counter_cop,
    coalesce(s.lines, 0) AS reserved_lines, s.codes AS reserved_codes, s.categories AS reserved_categories,
    s.cop AS reserved_cop
FROM current_rentals r
LEFT JOIN sides c ON c.contract_id = r.contract_id AND c.side = 'counter'
LEFT JOIN sides s ON s.contract_id = r.contract_id AND s.side = 'reserved'
