-- The placed lines of each contract's greatest revision.
SELECT * FROM current_rental_charges LEFT JOIN charge_categories USING (charge_code)
QUALIFY revision = max(revision) OVER (PARTITION BY contract_id)
    AND bucket IS NOT NULL AND line_pos IS NOT NULL
