-- One row for each day so far of each dollar contract with a plate.
SELECT contract_id, branch_id, advisor_id, plate, net_usd,
    unnest(generate_series(handover_date, least(return_date, DATE '2026-08-15'), INTERVAL 1 DAY))::DATE AS day
FROM dollar_contracts WHERE trim(plate, ' ') <> ''
