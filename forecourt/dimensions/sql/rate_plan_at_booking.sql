-- Each reservation with every version of its plan that was in force when it was booked.
SELECT r.reservation_id, p.valid_from, r.rate_plan, r.booked_at, p.plan_kind, p.plan_name
FROM current_reservations r
JOIN rate_plans p ON p.rate_plan = r.rate_plan AND p.valid_from <= r.booked_at
    AND (p.next_from IS NULL OR r.booked_at < p.next_from)
