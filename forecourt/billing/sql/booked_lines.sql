-- The live reservation lines of each rental that refers to a reservation.
SELECT r.contract_id, r.vat_pct, l.*
FROM current_rentals r JOIN live_reservation_lines l USING (reservation_id)
WHERE reservation_id > 0
