-- Each plan with its root, found by walking down from the roots; loops are never reached.
WITH RECURSIVE parents AS (
    SELECT rate_plan, refers_to FROM rate_plans
    QUALIFY row_number() OVER (PARTITION BY rate_plan ORDER BY valid_from DESC) = 1),
descent AS (
    SELECT rate_plan, rate_plan AS root_plan, 0 AS depth FROM parents
    WHERE refers_to IS NULL OR refers_to NOT IN (SELECT rate_plan FROM parents)
    UNION ALL
    SELECT p.rate_plan, d.root_plan, d.depth + 1 FROM parents p JOIN descent d ON p.refers_to = d.rate_plan),
counted AS (
    SELECT p.rate_plan, root_plan, depth,
        (SELECT count(*) FROM current_reservations r WHERE r.rate_plan = p.rate_plan) AS reservations
    FROM parents p LEFT JOIN descent USING (rate_plan))
SELECT *,
    if(root_plan IS NULL, NULL, sum(reservations) OVER (PARTITION BY root_plan))::BIGINT AS family_reservations
FROM counted
