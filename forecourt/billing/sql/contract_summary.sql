-- One row for each contract with live lines.
WITH sums AS (
    SELECT contract_id, max(currency) AS currency,
        sum(amount_usd) FILTER (category = 'TARIFA') AS base_usd,
        sum(amount_usd) FILTER (category <> 'TARIFA') AS extras_usd,
        string_agg(DISTINCT charge_code, ', ' ORDER BY charge_code) FILTER (category <> 'TARIFA') AS extra_codes,
        sum(amount_usd) AS gross_usd,
        sum(amount_usd) FILTER (bucket = 'M') AS gross_main_usd,
        sum(amount_usd) FILTER (bucket = 'S') AS gross_secondary_usd,
        coalesce(sum(prepaid_usd), 0) AS prepaid,
        coalesce(sum(counter_usd), 0) AS counter
    FROM charge_detail WHERE line_source = 'RENTAL_COUNTER' GROUP BY contract_id)
SELECT s.contract_id, s.currency, r.branch_id, r.advisor_id, r.handover_date, r.return_date, r.rental_days,
    r.vehicle_class, v.plate, base_usd, extras_usd, extra_codes, gross_usd, gross_main_usd, gross_secondary_usd,
    if(u.contract_id IS NULL, NULL, coalesce(u.discount, 0))::DECIMAL(28, 2) AS discount_usd,
    u.net::DECIMAL(28, 2) AS net_usd, u.vat::DECIMAL(28, 2) AS vat_usd, net_usd + vat_usd AS total_usd,
    prepaid - coalesce(u.discount_main, 0) AS prepaid_usd,
    counter - coalesce(u.discount_secondary, 0) AS counter_usd
FROM sums s
LEFT JOIN current_rentals r ON r.contract_id = s.contract_id
LEFT JOIN current_rentals u ON u.contract_id = s.contract_id AND u.currency = 'USD'
LEFT JOIN vehicles v ON v.vehicle_id = r.vehicle_id
