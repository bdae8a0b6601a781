-- The values that each report filter can take.
WITH contracts AS (
    SELECT * FROM current_rentals
    SEMI JOIN live_rental_lines USING (contract_id)
    LEFT JOIN contract_channels USING (contract_id)),
entries(dimension, value, day) AS (
    SELECT 'branch', branch_id::VARCHAR, handover_date FROM contracts
    UNION ALL SELECT 'class', vehicle_class, handover_date FROM contracts
    UNION ALL SELECT 'channel', channel, handover_date FROM contracts
    UNION ALL SELECT 'year', strftime(handover_date, '%Y'), handover_date FROM contracts)
SELECT dimension, value, count(*) AS contracts, min(day) AS first_day, max(day) AS last_day
FROM entries WHERE value IS NOT NULL GROUP BY ALL
