-- Headline figures per named branch and overall.
WITH scoped AS (
    SELECT 'BRANCH' AS grain, s.* FROM dollar_contracts s JOIN branches USING (branch_id)
    WHERE branch_name IS NOT NULL
    UNION ALL SELECT 'ALL', * REPLACE (NULL AS branch_id) FROM dollar_contracts),
sums AS (
    SELECT grain, branch_id, count(*) AS rentals, coalesce(sum(rental_days), 0)::BIGINT AS rented_days,
        coalesce(sum(base_usd), 0) AS base_usd, coalesce(sum(extras_usd), 0) AS extras_usd,
        coalesce(sum(net_usd), 0) AS net_usd
    FROM scoped GROUP BY ALL)
SELECT *, net_usd::DOUBLE / rentals AS ticket_usd,
    coalesce(100 * extras_usd::DOUBLE / nullif(base_usd + extras_usd, 0), 0) AS extras_pct,
    (base_usd + extras_usd)::DOUBLE / rentals AS gross_per_rental
FROM sums
