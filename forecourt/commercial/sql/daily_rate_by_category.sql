-- Base revenue per rented day for each vehicle size.
SELECT coalesce(class_size, '(sin grupo)') AS category, count(*) AS rentals,
    sum(rental_days)::BIGINT AS rented_days, coalesce(sum(main_local), 0) AS base_local,
    coalesce(sum(secondary_local), 0) AS extras_local, coalesce(sum(net_local), 0) AS net_local,
    base_local::DOUBLE / rented_days AS daily_rate
FROM current_rentals LEFT JOIN vehicle_class_decode USING (vehicle_class)
WHERE handover_date IS NOT NULL GROUP BY 1 HAVING rented_days > 0
