-- Each period for every listed branch and for the whole network.
SELECT *, 'BRANCH' AS grain, unnest((SELECT list(branch_id) FROM branches)) AS scope FROM look_backs
UNION ALL SELECT *, 'ALL', NULL FROM look_backs
