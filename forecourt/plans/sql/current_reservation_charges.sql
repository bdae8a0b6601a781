-- The newest version of each reservation charge line, in all revisions.
SELECT * FROM reservation_charges
QUALIFY row_number() OVER (
    PARTITION BY reservation_id, revision, bucket, line_pos ORDER BY updated_at DESC) = 1
