-- Rented days per month, branch and class over the class's days in service.
WITH capacity AS (
    SELECT strftime(day, '%Y-%m') AS month, vehicle_class, count(DISTINCT vehicle_id) AS class_fleet,
        count(*) AS class_days
    FROM service_periods JOIN all_days ON day BETWEEN since AND until
    WHERE day <= DATE '2026-08-15' GROUP BY ALL),
rented AS (
    SELECT strftime(handover_date, '%Y-%m') AS month, branch_id, vehicle_class, count(*) AS rentals,
        sum(rental_days)::BIGINT AS rented_days
    FROM current_rentals WHERE handover_date IS NOT NULL AND vehicle_class IS NOT NULL GROUP BY ALL)
SELECT *, round(100000 * rented_days // class_days * 0.001, 2) AS utilization_pct
FROM rented LEFT JOIN capacity USING (month, vehicle_class)
