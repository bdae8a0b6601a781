-- Advisors ranked by net revenue.
WITH advisors AS (
    SELECT advisor_id, count(*) AS rentals, coalesce(avg(s.net_usd), 0) AS ticket_usd,
        coalesce(sum(s.net_usd), 0) AS net_usd, coalesce(sum(base_usd), 0) AS base_usd,
        coalesce(sum(extras_usd), 0) AS extras_usd, coalesce(sum(discount_usd), 0) AS discount_usd,
        coalesce(sum(rental_days), 0)::BIGINT AS rented_days
    FROM dollar_contracts s WHERE advisor_id IS NOT NULL GROUP BY ALL)
SELECT advisor_id, row_number() OVER best_first AS place, rentals, net_usd, ticket_usd, base_usd, extras_usd,
    discount_usd, rented_days,
    coalesce(100 * extras_usd::DOUBLE / nullif(base_usd + extras_usd, 0), 0) AS extras_pct,
    coalesce(100 * (sum(net_usd) OVER best_first)::DOUBLE / nullif(sum(net_usd) OVER (), 0), 0) AS cumulative_pct
FROM advisors WINDOW best_first AS (ORDER BY net_usd DESC, advisor_id)
