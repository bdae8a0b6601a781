-- Vehicles per year by dominant segment, branch and class.
SELECT 'BRANCH_CLASS' AS grain, year, branch_id, vehicle_class, count(*) AS vehicles
FROM dominant_segments GROUP BY ALL
UNION ALL SELECT 'BRANCH', year, branch_id, NULL, count(*) FROM dominant_segments GROUP BY ALL
UNION ALL SELECT 'CLASS', year, NULL, vehicle_class, count(*) FROM dominant_segments GROUP BY ALL
