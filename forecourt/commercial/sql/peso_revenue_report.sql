-- Dollar contracts in pesos by branch, class and advisor, at the official rate and at the source's own.
WITH priced AS (
    SELECT c.*, b.branch_name, l.base_cop AS own_base, l.extras_cop AS own_extras, l.net_cop AS own_net,
        coalesce(r.rate, (SELECT arg_max(rate, day) FROM daily_fx_rates)) AS rate
    FROM dollar_contracts c
    JOIN contract_summary_local l USING (contract_id)
    LEFT JOIN branches b USING (branch_id)
    LEFT JOIN daily_fx_rates r ON r.day = c.handover_date),
entries AS (
    SELECT *, unnest(['all', 'branch', 'class', 'advisor']) AS dimension,
        unnest([NULL, if(branch_name IS NULL, NULL, branch_id::VARCHAR), vehicle_class, advisor_id::VARCHAR]) AS value
    FROM priced)
SELECT dimension, value, count(*) AS rentals,
    sum(round(coalesce(base_usd, 0) * rate)) AS base_cop,
    sum(round(coalesce(extras_usd, 0) * rate)) AS extras_cop,
    sum(round(coalesce(net_usd, 0) * rate)) AS net_cop,
    if(base_cop + extras_cop = 0, 0, 100 * extras_cop / (base_cop + extras_cop)) AS extras_pct,
    (base_cop + extras_cop) / rentals AS gross_per_rental,
    coalesce(sum(own_base), 0) AS source_base_cop, coalesce(sum(own_extras), 0) AS source_extras_cop,
    coalesce(sum(own_net), 0) AS source_net_cop
FROM entries WHERE dimension = 'all' OR value IS NOT NULL GROUP BY dimension, value
