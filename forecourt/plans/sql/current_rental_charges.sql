-- The newest version of each rental charge line, in all revisions.
SELECT * FROM rental_charges
QUALIFY row_number() OVER (
    PARTITION BY contract_id, revision, bucket, line_pos, serial_no ORDER BY updated_at DESC) = 1
