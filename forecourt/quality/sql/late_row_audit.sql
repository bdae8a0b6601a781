-- The contracts whose current row a nightly load misses.
WITH deliveries AS (
    SELECT *, landed_at::DATE + (landed_at > landed_at::DATE)::INT AS run FROM rentals),
runs AS (SELECT run, max(updated_at) AS newest FROM deliveries GROUP BY run),
marked AS (
    SELECT contract_id, updated_at, landed_at, (SELECT max(newest) FROM runs WHERE runs.run < d.run) AS mark
    FROM deliveries d),
judged AS (
    SELECT *, max(if(updated_at <= mark, NULL, updated_at)) OVER (PARTITION BY contract_id) AS mirrored
    FROM marked QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY updated_at DESC) = 1)
SELECT contract_id, updated_at, landed_at, mark, if(mirrored IS NULL, 'ABSENT', 'STALE') AS damage,
    mirrored AS mirrored_updated_at
FROM judged WHERE updated_at <= mark
