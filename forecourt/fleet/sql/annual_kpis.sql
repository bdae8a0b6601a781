-- Fleet, occupancy and revenue per handover year and over all of them.
WITH rented AS (
    SELECT year(handover_date) AS year, count(*) AS n, sum(rental_days) AS days
    FROM current_rentals WHERE handover_date IS NOT NULL GROUP BY ALL),
owned AS (SELECT year, count(*) AS n, sum(days) AS days FROM service_years GROUP BY ALL),
earned AS (
    SELECT year(handover_date) AS year, sum(base_usd) AS base, sum(extras_usd) AS extras,
        sum(discount_usd) AS discount, sum(net_usd) AS net
    FROM dollar_contracts GROUP BY ALL)
SELECT coalesce(year::VARCHAR, 'ALL') AS period, coalesce(max(owned.n), 0) AS fleet,
    coalesce(sum(owned.days), 0)::BIGINT AS fleet_days, coalesce(sum(rented.n), 0)::BIGINT AS rentals,
    coalesce(sum(rented.days), 0)::BIGINT AS rented_days,
    round(100000 * rented_days // nullif(fleet_days, 0) * 0.001, 2) AS occupancy_pct,
    coalesce(sum(base), 0) AS base_usd, coalesce(sum(extras), 0) AS extras_usd,
    coalesce(sum(discount), 0) AS discount_usd, coalesce(sum(net), 0) AS net_usd,
    round(((net_usd * 1000)::HUGEINT // nullif(rented_days, 0))::DECIMAL(28, 0) * 0.001, 2) AS net_per_day
FROM rented LEFT JOIN owned USING (year) LEFT JOIN earned USING (year)
GROUP BY ROLLUP (year)
