-- The branch and class in which each vehicle was rented most in each year.
SELECT year(handover_date)::INT AS year, vehicle_id, branch_id, vehicle_class
FROM current_rentals JOIN branches USING (branch_id)
WHERE handover_date IS NOT NULL AND vehicle_id IS NOT NULL AND vehicle_class IS NOT NULL
    AND branch_name IS NOT NULL
GROUP BY 1, 2, 3, 4
QUALIFY row_number() OVER (PARTITION BY year, vehicle_id ORDER BY count(*) DESC, branch_id, vehicle_class) = 1
