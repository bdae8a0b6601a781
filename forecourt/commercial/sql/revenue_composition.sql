-- Each handover day's header revenue as a base row and an extras row.
WITH long_form AS (
    SELECT handover_date AS day, measure,
        coalesce(sum(if(measure = 'BASE', main_local, secondary_local)), 0) AS amount_local
    FROM (SELECT *, unnest(['BASE', 'EXTRAS']) AS measure FROM current_rentals)
    WHERE handover_date IS NOT NULL GROUP BY ALL)
SELECT *,
    coalesce(100 * amount_local::DOUBLE / nullif(sum(amount_local) OVER (PARTITION BY day), 0), 0) AS share_pct
FROM long_form
