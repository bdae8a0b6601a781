-- Today's fleet counted overall, by branch, by category and by both.
SELECT ['BRANCH_CATEGORY', 'BRANCH', 'CATEGORY', 'ALL'][grouping(branch_id, category) + 1] AS grain,
    branch_id, category, count(*) AS vehicles,
    count(*) FILTER (v.on_rent = 1) AS on_rent, count(*) FILTER (v.ready = 1) AS ready,
    count(*) FILTER (v.ready = 1 AND v.on_rent = 0) AS ready_idle,
    count(*) FILTER (v.ready = 0 AND v.on_rent = 0) AS other,
    100 * count(*) FILTER (v.on_rent = 1) / count(*) AS utilization_pct
FROM vehicles v WHERE in_fleet
GROUP BY CUBE (branch_id, category) HAVING count(*) > 0
