-- The standard periods that end today.
SELECT days_back, DATE '2026-08-15' - days_back AS since, DATE '2026-08-15' AS until
FROM (VALUES (0), (7), (30), (90), (365)) t(days_back)
