-- Revenue per charge category; a day without a rate takes the latest one.
SELECT category, count(*) AS lines, count(DISTINCT contract_id) AS contracts, sum(amount) AS amount_usd,
    sum(round(amount * coalesce(rate, (SELECT arg_max(rate, day) FROM daily_fx_rates)))) AS amount_cop
FROM categorised_lines LEFT JOIN daily_fx_rates ON day = handover_date
GROUP BY category
