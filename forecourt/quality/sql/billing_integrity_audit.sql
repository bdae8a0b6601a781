-- The contracts whose figures do not add up.
WITH sums AS (
    SELECT contract_id, count(*) AS n, sum(amount) AS amount FROM live_rental_lines GROUP BY contract_id),
gaps AS (
    SELECT contract_id, updated_at IS NULL AS headless, coalesce(n, 0) AS lines, coalesce(amount, 0) AS gross,
        gross - coalesce(discount, 0) - net AS net_gap,
        vat - round(net::DECIMAL(28, 2) * coalesce(vat_pct, 19) * 0.01, 2) AS vat_gap
    FROM current_rentals FULL JOIN sums USING (contract_id))
SELECT contract_id,
    CASE WHEN headless THEN 'NO_HEADER' WHEN lines = 0 THEN 'NO_LINES' WHEN vat_gap IS NULL THEN 'NO_TOTAL'
        WHEN abs(net_gap) > 0.01 THEN 'NET_MISMATCH' WHEN abs(vat_gap) > 0.01 THEN 'VAT_MISMATCH' END AS finding,
    lines, gross, net_gap, vat_gap
FROM gaps WHERE finding IS NOT NULL
