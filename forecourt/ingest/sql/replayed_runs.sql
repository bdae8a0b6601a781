-- The past runs that a replay goes through, each with the time of the one before.
SELECT run_no, run_at, lag(run_at) OVER (ORDER BY run_no) AS previous_run_at
FROM (VALUES (1, TIMESTAMP '2025-01-01'), (2, TIMESTAMP '2026-07-01'), (3, TIMESTAMP '2026-08-16'),
    (4, TIMESTAMP '2026-08-17')) t(run_no, run_at)
