-- The dollar contracts with a real vehicle and money to collect.
SELECT * FROM dollar_contracts WHERE trim(plate, ' ') <> '' AND total_usd > 0
