-- Each table's rows and the span of its business date.
SELECT 'rentals' AS table_name, count(*) AS row_count, 'handover_date' AS date_column,
    count(handover_date) AS dated_rows, min(handover_date) AS first_day, max(handover_date) AS last_day
FROM rentals
UNION ALL
SELECT 'reservations', count(*), 'handover_date', count(handover_date), min(handover_date), max(handover_date)
FROM reservations
UNION ALL SELECT 'vehicles', count(*), 'in_date', count(in_date), min(in_date), max(in_date) FROM vehicles
UNION ALL
SELECT 'rate_plans', count(*), 'valid_from', count(*), min(valid_from)::DATE, max(valid_from)::DATE
FROM rate_plans
UNION ALL SELECT 'invoices', count(*), 'issue_date', count(*), min(issue_date), max(issue_date) FROM invoices
UNION ALL
SELECT 'form_posts', count(*), 'posted_at', count(*), min(posted_at)::DATE, max(posted_at)::DATE FROM form_posts
UNION ALL SELECT 'ops_logs', count(*), 'entry_date', count(*), min(entry_date), max(entry_date) FROM ops_logs
UNION ALL SELECT 'rental_charges', count(*), NULL, 0, NULL, NULL FROM rental_charges
UNION ALL SELECT 'reservation_charges', count(*), NULL, 0, NULL, NULL FROM reservation_charges
UNION ALL SELECT 'branches', count(*), NULL, 0, NULL, NULL FROM branches
UNION ALL SELECT 'parties', count(*), NULL, 0, NULL, NULL FROM parties
