-- The charge mirror after the replayed runs. A run's mark is the newest change that the one before saw.
WITH marked AS (
    SELECT run_at, greatest(TIMESTAMP '2025-01-01' - INTERVAL 365 DAY,
        (SELECT max(updated_at) FROM rental_charges WHERE landed_at <= previous_run_at)) AS mark
    FROM replayed_runs),
batches AS (
    SELECT c.*, run_at FROM marked JOIN rental_charges c ON landed_at <= run_at
    QUALIFY updated_at > mark AND row_number() OVER (
        PARTITION BY run_at, contract_id, revision, bucket, line_pos, serial_no ORDER BY updated_at DESC) = 1)
SELECT contract_id, revision, bucket, line_pos, serial_no, updated_at, charge_code, currency, amount,
    run_at AS loaded_at
FROM batches
QUALIFY bucket IS NULL OR line_pos IS NULL
    OR run_at = max(run_at) OVER (PARTITION BY contract_id, revision, bucket, line_pos, serial_no)
