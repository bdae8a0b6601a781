-- Every cell of the fleet by class and year, and of today's free vehicles by branch and category.
WITH counted AS (
    SELECT 'CLASS_BY_YEAR' AS matrix, vehicle_class AS row_label, year::VARCHAR AS column_label, vehicles AS n
    FROM fleet_segments WHERE grain = 'CLASS'
    UNION ALL
    SELECT 'FREE_BY_BRANCH', branch_name, coalesce(category, '(sin grupo)'), count(*) FILTER (ready = 1 AND on_rent = 0)
    FROM vehicles JOIN branches USING (branch_id) WHERE in_fleet AND branch_name IS NOT NULL GROUP BY ALL)
SELECT matrix, row_label, column_label, coalesce(n, 0) AS vehicles
FROM (SELECT DISTINCT matrix, row_label FROM counted)
JOIN (SELECT DISTINCT matrix, column_label FROM counted) USING (matrix)
LEFT JOIN counted USING (matrix, row_label, column_label)
