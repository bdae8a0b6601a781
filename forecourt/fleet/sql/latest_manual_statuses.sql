-- The twenty vehicle-days that were set by hand most recently.
SELECT *, row_number() OVER (ORDER BY posted_at DESC, vehicle_id, day)::INT AS place
FROM manual_status_merge QUALIFY place <= 20
