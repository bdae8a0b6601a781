-- Net at the official rate against net at the source's own rate.
SELECT s.contract_id, s.handover_date, net_usd, rate AS official_rate,
    round(net_usd * rate) AS official_cop,
    round(net_local) AS source_cop,
    round(net_usd * rate - round(net_local)) AS variance_cop
FROM dollar_contracts s
JOIN current_rentals USING (contract_id)
LEFT JOIN daily_fx_rates ON day = s.handover_date
