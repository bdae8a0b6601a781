-- Each vehicle's days in service in each year that has handovers.
SELECT vehicle_id, year,
    least(until, make_date(year, 12, 31)) - greatest(since, make_date(year, 1, 1)) + 1 AS days
FROM service_periods
JOIN (SELECT DISTINCT year(handover_date) AS year FROM current_rentals)
    ON year BETWEEN year(since) AND year(until)
