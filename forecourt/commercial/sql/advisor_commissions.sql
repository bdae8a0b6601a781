-- Each advisor's monthly commission base.
SELECT strftime(handover_date, '%Y-%m') AS month, advisor_id,
    coalesce(party_name, '(sin mapear)') AS advisor_name,
    count(DISTINCT contract_id) AS contracts, count(*) FILTER (counter_usd > 0) AS counter_lines,
    round(1.19 * sum(if(commissionable, counter_usd, 0)), 2) AS base_usd,
    round(1.19 * sum(if(commissionable, counter_cop, 0)), 2) AS base_cop,
    100 * sum(if(commissionable, counter_usd, 0))::DOUBLE / nullif(sum(counter_usd), 0) AS commissionable_pct
FROM charge_ledger LEFT JOIN parties ON party_id = advisor_id AND party_kind = 'advisor'
GROUP BY ALL
