-- The newest version of each contract header.
SELECT * FROM rentals
QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY updated_at DESC) = 1
