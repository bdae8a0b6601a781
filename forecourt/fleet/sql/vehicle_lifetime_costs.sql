-- Each vehicle's use and revenue up to today against its incident and transfer costs.
WITH days AS (
    SELECT vehicle_id, unnest(generate_series(since, least(until, DATE '2026-08-15'), INTERVAL 1 DAY))::DATE AS day
    FROM service_periods),
begun AS (SELECT * FROM current_rentals WHERE handover_date <= DATE '2026-08-15'),
figures AS (
    SELECT vehicle_id, plate,
        (SELECT count(*) FROM days d WHERE d.vehicle_id = v.vehicle_id) AS service_days,
        (SELECT count(*) FROM begun r WHERE r.vehicle_id = v.vehicle_id) AS rentals,
        (SELECT count(DISTINCT day) FROM days d JOIN begun r USING (vehicle_id)
            WHERE d.vehicle_id = v.vehicle_id AND day BETWEEN handover_date AND coalesce(return_date, day))
            AS occupied_days,
        (SELECT coalesce(sum(net_local), 0) FROM begun r WHERE r.vehicle_id = v.vehicle_id) AS revenue_local,
        (SELECT coalesce(sum(cost_local), 0) FROM ops_logs l
            WHERE l.vehicle_id = v.vehicle_id AND log_kind = 'incident') AS incident_cost,
        (SELECT coalesce(sum(cost_local), 0) FROM ops_logs l
            WHERE l.vehicle_id = v.vehicle_id AND log_kind = 'transfer') AS transfer_cost
    FROM vehicles v WHERE vehicle_id <> 99999999)
SELECT *, revenue_local - incident_cost - transfer_cost AS margin_local,
    (incident_cost + transfer_cost) / nullif(service_days, 0) AS cost_per_day,
    100 * occupied_days / nullif(service_days, 0) AS occupancy_pct
FROM figures
