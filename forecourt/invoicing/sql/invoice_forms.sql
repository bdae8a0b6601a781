-- Each form post once, with its contract number and amounts typed.
SELECT post_id, posted_at, form_action, invoice_id, nullif(trim(invoice_no, ' '), '') AS invoice_no,
    try_cast(regexp_extract(trim(contract_text, ' '), '^\d{1,18}$') AS BIGINT) AS contract_id,
    coalesce(p.prepaid_amount, 0)::DECIMAL(18, 2) AS prepaid_amount,
    coalesce(p.counter_amount, 0)::DECIMAL(18, 2) AS counter_amount,
    (coalesce(p.prepaid_amount, 0) + coalesce(p.counter_amount, 0))::DECIMAL(18, 2) AS total
FROM (SELECT DISTINCT * FROM form_posts) p
