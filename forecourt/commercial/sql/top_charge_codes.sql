-- The twenty codes with most dollar revenue.
WITH best AS (
    SELECT charge_code, row_number() OVER (ORDER BY sum(amount) DESC, charge_code)::INT AS place, category,
        count(*) AS lines, count(DISTINCT contract_id) AS contracts, sum(amount) AS amount_usd
    FROM categorised_lines GROUP BY charge_code, category QUALIFY place <= 20)
SELECT *, if(sum(amount_usd) OVER () > 0, 100 * amount_usd::DOUBLE / sum(amount_usd) OVER (), 0) AS share_pct
FROM best
