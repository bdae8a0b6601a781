-- 24-hour blocks per month and branch against the target.
WITH days AS (
    SELECT d.*, date_trunc('month', day)::TIMESTAMP AS opens,
        epoch_us(least(return_at, TIMESTAMP '2026-08-16', opens + INTERVAL 1 MONTH))
            - epoch_us(greatest(handover_at, opens)) AS elapsed,
        row_number() OVER (PARTITION BY contract_id, date_trunc('month', day) ORDER BY day) = 1 AS is_first
    FROM contract_days d JOIN current_rentals USING (contract_id) WHERE handover_at IS NOT NULL),
months AS (
    SELECT strftime(day, '%Y-%m') AS month, branch_id, count(DISTINCT contract_id) AS contracts,
        count(DISTINCT (plate, day)) AS occupied_days,
        (sum(greatest(1, ceil(elapsed / 86400e6))) FILTER (is_first))::BIGINT AS blocks,
        if(count(b.branch_id) > 0, 500, 0) AS target
    FROM days LEFT JOIN branches b USING (branch_id) GROUP BY ALL)
SELECT *, coalesce(100 * blocks / nullif(target, 0), 0) AS attainment_pct,
    coalesce(100 * sum(blocks) OVER (PARTITION BY month) / (SELECT nullif(500 * count(*), 0) FROM branches), 0)
        AS overall_pct
FROM months
