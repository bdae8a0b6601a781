-- Rental headers with names and revenue. Quotients are cut off one digit past their rounding.
SELECT r.contract_id, b.branch_name, e.branch_name AS return_branch_name, v.plate, c.class_label,
    round(main_local) AS base_cop, round(secondary_local) AS extras_cop, round(net_local) AS net_cop,
    round(vat::DECIMAL(25, 2) * fx_rate) AS vat_cop,
    round(((main_local::DECIMAL(25, 2) * 100)::HUGEINT // nullif(rental_days, 0))::DECIMAL(28, 0) * 0.01)
        AS daily_rate_cop,
    if(currency = 'USD', net_main, NULL) AS base_usd,
    if(currency = 'USD', net, NULL) AS net_usd,
    round(((base_usd::DECIMAL(25, 2) * 1000)::HUGEINT // nullif(rental_days, 0))::DECIMAL(28, 0) * 0.001, 2)
        AS daily_rate_usd
FROM current_rentals r
LEFT JOIN branches b ON b.branch_id = r.branch_id
LEFT JOIN branches e ON e.branch_id = r.return_branch_id
LEFT JOIN vehicles v ON v.vehicle_id = r.vehicle_id
LEFT JOIN vehicle_class_decode c ON c.vehicle_class = r.vehicle_class
