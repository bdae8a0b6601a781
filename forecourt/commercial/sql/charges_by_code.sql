-- The ledger by charge code.
SELECT charge_code, ledger_group, count(DISTINCT contract_id) AS contracts, count(*) AS lines,
    sum(counter_usd) AS counter_usd, sum(prepaid_usd) AS prepaid_usd, sum(amount_usd) AS total_usd,
    sum(counter_cop) AS counter_cop, sum(prepaid_cop) AS prepaid_cop, sum(amount_cop) AS total_cop,
    (charge_code IN ('AD', 'BF', 'LD', 'BS', 'UP', 'CS', 'BC', 'PF', 'SL')) IS TRUE AS earns_commission
FROM charge_ledger GROUP BY ALL
