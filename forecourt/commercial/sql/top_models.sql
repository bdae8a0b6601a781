-- The twenty most rented models.
SELECT vehicle, row_number() OVER (ORDER BY count(*) DESC, vehicle)::INT AS place, count(*) AS rentals,
    sum(s.net_usd) AS net_usd, avg(s.net_usd) AS ticket_usd, sum(rental_days)::BIGINT AS rented_days,
    count(DISTINCT s.plate) AS plates
FROM dollar_contracts s JOIN contract_360 USING (contract_id)
WHERE vehicle <> '' GROUP BY vehicle QUALIFY place <= 20
