-- Billable contracts in pesos; a day without a rate takes the latest one.
WITH priced AS (
    SELECT s.*, coalesce(f.rate, (SELECT arg_max(rate, day) FROM daily_fx_rates)) AS rate
    FROM billable_contracts s LEFT JOIN daily_fx_rates f ON day = handover_date)
SELECT s.contract_id, s.handover_date, nullif(branch_name, '') AS branch_name, plate,
    nullif(party_name, '') AS partner_name, extra_codes, rate,
    round(coalesce(base_usd, 0) * rate) AS base_cop,
    round(coalesce(extras_usd, 0) * rate) AS extras_cop,
    round(discount_usd * rate) AS discount_cop,
    round(net_usd * rate) AS net_cop,
    round(vat_usd * rate) AS vat_cop,
    round(total_usd * rate) AS total_cop,
    round(prepaid_usd * rate) * 1.19 AS prepaid_with_vat_cop,
    round(counter_usd * rate) * 1.19 AS counter_with_vat_cop
FROM priced s
JOIN current_rentals r USING (contract_id)
LEFT JOIN branches b ON b.branch_id = s.branch_id
LEFT JOIN parties ON party_id = customer_id AND party_id > 0 AND party_kind = 'partner'
