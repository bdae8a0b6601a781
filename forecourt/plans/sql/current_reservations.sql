-- The newest version of each reservation.
SELECT * FROM reservations
QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY updated_at DESC) = 1
