-- Days on rent and evenly spread net revenue per month and advisor.
SELECT strftime(day, '%Y-%m') AS month, advisor_id, count(DISTINCT (plate, day)) AS occupied_days,
    count(*) AS car_days, count(DISTINCT contract_id) AS contracts, count(DISTINCT plate) AS plates,
    sum(share) AS net_usd
FROM (SELECT *, coalesce(net_usd, 0)::DOUBLE / count(*) OVER (PARTITION BY contract_id) AS share
    FROM contract_days)
GROUP BY ALL
