-- Each dated rental's description, stay, revenue and extras side by side.
SELECT c.*, r.status, r.branch_id, r.advisor_id,
    s.handover_date AS planned_handover_date, s.return_date AS planned_return_date,
    r.handover_date, r.return_date, r.rental_days, r.vehicle_class, e.class_label,
    p.parent_name AS partner_group, p.country AS partner_country,
    r.main_payment, r.secondary_payment, r.currency AS rental_currency,
    base_cop, extras_cop, net_cop, vat_cop, daily_rate_cop, base_usd, net_usd, daily_rate_usd,
    counter_lines, counter_codes,
    (SELECT string_agg(description, '; ' ORDER BY description) FROM charge_descriptions
        WHERE list_contains(string_split(counter_codes, ', '), charge_code)) AS counter_descriptions,
    counter_categories, counter_cop, reserved_lines, reserved_codes,
    (SELECT string_agg(description, '; ' ORDER BY description) FROM charge_descriptions
        WHERE list_contains(string_split(reserved_codes, ', '), charge_code)) AS reserved_descriptions,
    reserved_categories, reserved_cop
FROM contract_360 c
JOIN current_rentals r USING (contract_id)
JOIN rentals_enriched e USING (contract_id)
JOIN contract_extras USING (contract_id)
LEFT JOIN current_reservations s ON s.reservation_id = c.reservation_id
LEFT JOIN parties p ON p.party_id = if(is_b2b, r.customer_id, NULL)
WHERE r.handover_date IS NOT NULL
