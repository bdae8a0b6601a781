-- Scores and pass rates per branch and overall.
WITH answers AS (
    SELECT branch_id, score,
        unnest(['cash', 'office', 'inventory', 'documents', 'system', 'security', 'fuel']) AS item,
        unnest(checks[1:7]) AS passed
    FROM ops_logs WHERE log_kind = 'checklist')
SELECT if(grouping(branch_id) = 1, 'ALL', 'BRANCH') AS grain, branch_id, item, count(passed) AS answered,
    100 * avg(passed) AS pass_pct, count(*) AS checklists, avg(score) AS mean_score,
    count(*) FILTER (score < 5) AS low_scores, count(*) FILTER (score = 7) AS perfect_scores
FROM answers GROUP BY item, ROLLUP (branch_id)
