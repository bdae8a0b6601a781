-- The rentals that got another class than reserved.
SELECT contract_id, branch_id, handover_date, reserved_class, r.vehicle_class AS delivered_class, class_change,
    wanted.class_label AS reserved_label, given.class_label AS delivered_label
FROM current_rentals r
JOIN contract_360 USING (contract_id)
JOIN vehicle_class_decode wanted ON wanted.vehicle_class = reserved_class
JOIN vehicle_class_decode given ON given.vehicle_class = r.vehicle_class
WHERE class_change <> 'MATCH' AND handover_date IS NOT NULL
