-- Rentals per pair of a reserved class and a different delivered one.
SELECT reserved_class, vehicle_class AS delivered_class, count(*) AS rentals,
    coalesce(sum(net_usd), 0) AS net_usd
FROM dollar_contracts JOIN contract_360 USING (contract_id)
WHERE reserved_class <> vehicle_class GROUP BY ALL
