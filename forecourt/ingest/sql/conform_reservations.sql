-- Current reservations with their staged amount and time converted, and the first column that was bad.
WITH converted AS (
    SELECT *,
        try_cast(regexp_extract(prepaid_local_text, '^-?\d{1,16}(\.\d{1,2})?$') AS DECIMAL(18, 2))
            AS prepaid_local,
        try_strptime(regexp_extract(cancelled_at_text, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
            '%Y-%m-%d %H:%M:%S') AS cancelled_at
    FROM current_reservations)
SELECT reservation_id, handover_date, status, campaign, prepaid_local, cancelled_at,
    CASE WHEN prepaid_local IS NULL AND prepaid_local_text NOT IN ('', 'NaT') THEN 'prepaid_local_text'
        WHEN cancelled_at IS NULL AND cancelled_at_text NOT IN ('', 'NaT') THEN 'cancelled_at_text'
    END AS bad_column
FROM converted
