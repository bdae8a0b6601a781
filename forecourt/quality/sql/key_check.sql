-- How each extract's rows fall under its key.
WITH counts(table_name, row_count, versions, current_rows, null_key_rows, coarse_clashes, orphan_rows) AS (
    SELECT 'rentals', (SELECT count(*) FROM rentals),
        (SELECT count(DISTINCT (contract_id, updated_at)) FROM rentals), count(*), 0, 0,
        count(*) FILTER (reservation_id > 0 AND reservation_id NOT IN (SELECT reservation_id FROM reservations))
    FROM current_rentals
    UNION ALL
    SELECT 'reservations', (SELECT count(*) FROM reservations),
        (SELECT count(DISTINCT (reservation_id, updated_at)) FROM reservations), count(*), 0, 0, 0
    FROM current_reservations
    UNION ALL
    SELECT 'rental_charges', (SELECT count(*) FROM rental_charges),
        (SELECT count(DISTINCT (contract_id, revision, bucket, line_pos, serial_no, updated_at))
            FROM rental_charges),
        count(*), count(*) FILTER (bucket IS NULL OR line_pos IS NULL),
        count(*) - count(DISTINCT (contract_id, revision)),
        count(*) FILTER (contract_id NOT IN (SELECT contract_id FROM rentals))
    FROM current_rental_charges
    UNION ALL
    SELECT 'reservation_charges', (SELECT count(*) FROM reservation_charges),
        (SELECT count(DISTINCT (reservation_id, revision, bucket, line_pos, updated_at)) FROM reservation_charges),
        count(*), count(*) FILTER (bucket IS NULL OR line_pos IS NULL),
        count(*) - count(DISTINCT (reservation_id, revision)),
        count(*) FILTER (reservation_id NOT IN (SELECT reservation_id FROM reservations))
    FROM current_reservation_charges)
SELECT table_name, row_count, row_count - versions AS repeated_rows, versions - current_rows AS superseded_rows,
    current_rows, null_key_rows, coarse_clashes, orphan_rows
FROM counts
