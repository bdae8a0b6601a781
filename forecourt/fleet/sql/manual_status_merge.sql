-- The vehicle-days that are set and not cleared afterwards.
WITH events AS (
    SELECT *, unnest(generate_series(from_day, to_day, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT * FROM form_posts) SEMI JOIN vehicles USING (vehicle_id)
    WHERE form_action = 'clear_status' OR (form_action = 'set_status'
        AND manual_status IN ('PYP', 'PYP_EXENTO', 'TALLER', 'TRANSITO', 'LAVADO', 'BLOQUEADO'))),
standing AS (
    SELECT * FROM events
    QUALIFY NOT bool_or(form_action = 'clear_status')
        OVER (PARTITION BY vehicle_id, day ORDER BY posted_at DESC, post_id DESC))
SELECT vehicle_id, day, manual_status, nullif(trim(note, ' '), '') AS note,
    first_value(branch_id) OVER in_time AS branch_id, posted_by, posted_at
FROM standing
WINDOW in_time AS (PARTITION BY vehicle_id, day ORDER BY posted_at, post_id)
QUALIFY lead(post_id) OVER in_time IS NULL
