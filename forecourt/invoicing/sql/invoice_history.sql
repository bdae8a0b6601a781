-- Every invoice with the rate that it implies.
SELECT invoice_id, coalesce(handover_date, issue_date) AS report_date, finalized,
    coalesce(reviewed, false) AS reviewed, rate AS official_rate, difference,
    round(((total::DECIMAL(28, 2) * 100000)::HUGEINT // if(total_usd > 0, (total_usd * 100)::HUGEINT, NULL)
        )::BIGINT * 0.001, 2) AS implied_rate,
    implied_rate - rate AS rate_gap,
    row_number() OVER (ORDER BY finalized DESC, coalesce(finalized_at, captured_at) DESC, invoice_id) AS place
FROM priced_invoices
