-- Each category's share of peso revenue per listed branch and overall.
WITH scoped AS (
    SELECT 'ALL' AS grain, NULL AS branch_id, category, amount_local FROM live_rental_lines
    UNION ALL
    SELECT 'BRANCH', branch_id, category, amount_local
    FROM live_rental_lines JOIN current_rentals USING (contract_id) JOIN branches USING (branch_id)),
sums AS (
    SELECT grain, branch_id, category, count(*) AS lines, coalesce(sum(round(amount_local)), 0) AS amount_cop
    FROM scoped GROUP BY ALL)
SELECT *, 100 * amount_cop::DOUBLE / nullif(sum(amount_cop) OVER scope, 0) AS share_pct,
    100 * (sum(if(category <> 'TARIFA', amount_cop, 0)) OVER scope)::DOUBLE
        / nullif(sum(if(category IS NULL, 0, amount_cop)) OVER scope, 0) AS extras_pct
FROM sums WINDOW scope AS (PARTITION BY grain, branch_id)
