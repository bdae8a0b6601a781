-- The dated reservations that were served or lost.
SELECT *, year(handover_date)::INT AS year FROM current_reservations
WHERE handover_date IS NOT NULL AND outcome IN ('served', 'customer_cancel', 'no_show', 'operator_cancel')
