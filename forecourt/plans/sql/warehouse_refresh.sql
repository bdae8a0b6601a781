-- Control totals of the contract summary when every table is cut down to tenant 71 first.
WITH own_rentals AS (SELECT * FROM current_rentals WHERE tenant_code = 71),
own_lines AS (
    SELECT * FROM current_rental_charges WHERE tenant_code = 71
    QUALIFY revision = max(revision) OVER (PARTITION BY contract_id)
        AND bucket IS NOT NULL AND line_pos IS NOT NULL),
own_booked AS (
    SELECT * FROM current_reservation_charges WHERE tenant_code = 71
    QUALIFY revision = max(revision) OVER (PARTITION BY reservation_id)
        AND bucket IS NOT NULL AND line_pos IS NOT NULL),
reserved AS (
    SELECT reservation_id, bucket, charge_code, sum(amount) AS amount FROM own_booked GROUP BY ALL),
per_contract AS (
    SELECT l.contract_id, r.branch_id, r.handover_date,
        if(r.currency = 'USD', r.net, NULL) AS net_usd,
        if(r.currency = 'USD', r.net::DECIMAL(28, 2) + r.vat, NULL) AS total_usd,
        if(r.currency = 'USD', r.discount_main, NULL) AS discount_main,
        sum(l.amount) FILTER (l.currency = 'USD') AS gross_usd,
        sum(b.amount) FILTER (l.currency = 'USD') AS prepaid
    FROM own_lines l
    LEFT JOIN own_rentals r USING (contract_id)
    LEFT JOIN reserved b ON b.reservation_id = r.reservation_id AND b.reservation_id > 0
        AND b.bucket = l.bucket AND b.charge_code = l.charge_code
    GROUP BY ALL)
SELECT branch_id, strftime(handover_date, '%Y-%m') AS month, count(*) AS contracts,
    coalesce(sum(gross_usd), 0) AS gross_usd,
    coalesce(sum(net_usd), 0) AS net_usd,
    coalesce(sum(total_usd), 0) AS total_usd,
    coalesce(sum(prepaid), 0) - coalesce(sum(discount_main), 0) AS prepaid_usd,
    coalesce(sum(round(total_usd * rate)), 0) AS total_cop,
    count(*) - count(rate) AS without_rate
FROM per_contract LEFT JOIN daily_fx_rates ON day = handover_date
GROUP BY ALL
