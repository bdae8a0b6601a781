-- The commonest values of text columns with up to 100 values, and the smallest of the others.
WITH cells AS (
    SELECT 'rentals' AS table_name, column_name, value FROM rentals UNPIVOT (value FOR column_name IN (
        vehicle_class, status, agency_type, main_payment, secondary_payment, currency))
    UNION ALL
    SELECT 'rental_charges', column_name, value FROM rental_charges UNPIVOT (value FOR column_name IN (
        bucket, charge_code, currency))
    UNION ALL
    SELECT 'reservations', column_name, value FROM reservations UNPIVOT (value FOR column_name IN (
        vehicle_class, rate_plan, campaign, status, outcome, prepaid_local_text, cancelled_at_text))
    UNION ALL
    SELECT 'reservation_charges', column_name, value FROM reservation_charges UNPIVOT (value FOR column_name IN (
        bucket, charge_code, currency))
    UNION ALL
    SELECT 'vehicles', column_name, value FROM vehicles UNPIVOT (value FOR column_name IN (
        plate, vehicle_class, category, brand, model_name, fleet_class, remark))),
counts AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS distinct_count,
        if(distinct_count <= 100, count(*), NULL) AS occurrences
    FROM cells GROUP BY table_name, column_name, value)
SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY occurrences DESC, value)::INT AS place,
    value, occurrences, distinct_count
FROM counts QUALIFY place <= if(distinct_count <= 100, 5, 3)
