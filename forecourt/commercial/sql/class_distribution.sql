-- Figures per delivered class.
SELECT vehicle_class, count(*) AS rentals, coalesce(sum(s.net_usd), 0) AS net_usd,
    coalesce(avg(s.net_usd), 0) AS ticket_usd, coalesce(avg(rental_days), 0) AS mean_days,
    count(*) FILTER (reserved_class <> vehicle_class) AS class_changes,
    count(*) FILTER (reserved_class IS NULL) AS walk_ins,
    100 * class_changes / greatest(1, count(reserved_class)) AS change_pct
FROM dollar_contracts s JOIN contract_360 USING (contract_id)
WHERE vehicle_class IS NOT NULL GROUP BY vehicle_class
