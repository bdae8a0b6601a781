-- Every day of the calendar.
SELECT d::DATE AS day FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) t(d)
