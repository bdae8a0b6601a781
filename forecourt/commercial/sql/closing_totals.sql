-- Billable contracts summed per branch and handover day.
SELECT branch_id, handover_date, count(*) AS contracts,
    coalesce(sum(s.gross_usd), 0) AS gross_usd, sum(s.discount_usd) AS discount_usd,
    sum(s.net_usd) AS net_usd, sum(s.vat_usd) AS vat_usd, sum(s.total_usd) AS total_usd,
    coalesce(sum(round(s.gross_usd * rate)), 0) AS gross_cop,
    coalesce(sum(round(s.discount_usd * rate)), 0) AS discount_cop,
    coalesce(sum(round(s.net_usd * rate)), 0) AS net_cop,
    coalesce(sum(round(s.vat_usd * rate)), 0) AS vat_cop,
    coalesce(sum(round(s.total_usd * rate)), 0) AS total_cop,
    avg(s.net_usd) AS ticket_usd
FROM billable_contracts s LEFT JOIN daily_fx_rates ON day = handover_date
GROUP BY ALL
