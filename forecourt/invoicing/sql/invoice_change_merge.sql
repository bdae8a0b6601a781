-- The invoices after their change posts, replayed one step at a time.
WITH RECURSIVE posts AS (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY posted_at, post_id) AS step
    FROM invoice_forms WHERE form_action IN ('edit', 'finalize', 'review', 'unreview', 'reopen', 'delete')),
states AS (
    SELECT invoice_id, contract_id, total::DECIMAL(18, 2) AS total,
        prepaid_amount::DECIMAL(18, 2) AS prepaid_amount, counter_amount::DECIMAL(18, 2) AS counter_amount,
        finalized, finalized_at, coalesce(reviewed, false) AS reviewed,
        0::BIGINT AS applied, 0::BIGINT AS refused, false AS deleted
    FROM invoices
    UNION ALL
    SELECT s.invoice_id,
        if(done = 'edit', p.contract_id, s.contract_id), if(done = 'edit', p.total, s.total),
        if(done = 'edit', p.prepaid_amount, s.prepaid_amount), if(done = 'edit', p.counter_amount, s.counter_amount),
        CASE done WHEN 'finalize' THEN true WHEN 'reopen' THEN false ELSE s.finalized END,
        CASE done WHEN 'finalize' THEN p.posted_at WHEN 'reopen' THEN NULL ELSE s.finalized_at END,
        CASE done WHEN 'review' THEN true WHEN 'unreview' THEN false ELSE s.reviewed END,
        s.applied + (done <> 'nothing')::INT, s.refused + (done = 'nothing')::INT, done = 'delete'
    FROM (
        SELECT s, p, if(CASE form_action
            WHEN 'delete' THEN true
            WHEN 'edit' THEN NOT s.finalized AND p.contract_id IS NOT NULL AND p.total > 0
            WHEN 'finalize' THEN NOT s.finalized
            ELSE s.finalized END, form_action, 'nothing') AS done
        FROM states s JOIN posts p ON p.invoice_id = s.invoice_id AND step = applied + refused + 1
        WHERE NOT deleted))
SELECT * EXCLUDE (deleted) FROM states
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY applied + refused DESC) = 1 AND NOT deleted
