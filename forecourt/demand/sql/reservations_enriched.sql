-- Current reservations with their branches and class size.
SELECT reservation_id, booked_at, handover_date, return_date, r.vehicle_class, status, outcome,
    b.branch_name, b.city, e.branch_name AS return_branch_name, class_size
FROM current_reservations r
LEFT JOIN branches b ON b.branch_id = r.branch_id
LEFT JOIN branches e ON e.branch_id = r.return_branch_id
LEFT JOIN vehicle_class_decode c ON c.vehicle_class = r.vehicle_class
