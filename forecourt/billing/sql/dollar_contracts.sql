-- The contracts that the commercial reports cover.
SELECT * FROM contract_summary WHERE currency = 'USD' AND handover_date IS NOT NULL
