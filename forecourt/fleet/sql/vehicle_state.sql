-- Today's fleet with each vehicle's state.
SELECT vehicle_id, plate, vehicle_class, category, branch_id, branch_name, city,
    CASE WHEN on_rent = 1 THEN 'On rent' WHEN ready = 1 THEN 'Ready to rent' ELSE 'Otro' END AS vehicle_status
FROM vehicles LEFT JOIN branches USING (branch_id) WHERE in_fleet
