-- The placed lines of each reservation's greatest revision.
SELECT * FROM current_reservation_charges LEFT JOIN charge_categories USING (charge_code)
QUALIFY revision = max(revision) OVER (PARTITION BY reservation_id)
    AND bucket IS NOT NULL AND line_pos IS NOT NULL
