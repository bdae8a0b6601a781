-- The thousand most recent closes of listed branches.
SELECT row_number() OVER (ORDER BY day DESC, branch_id)::INT AS place, day, branch_id, branch_name,
    c.* EXCLUDE (day, branch_id)
FROM daily_close c JOIN branches USING (branch_id) WHERE day <= DATE '2026-08-15'
QUALIFY place <= 1000
