-- Contract totals in pesos at the source's own rate.
WITH lines AS (
    SELECT *, (SELECT coalesce(sum(b.amount_local), 0) FROM booked_lines b
        WHERE b.contract_id = l.contract_id AND b.bucket = l.bucket AND b.charge_code = l.charge_code
    ) AS reserved
    FROM live_rental_lines l),
sums AS (
    SELECT contract_id,
        sum(round(amount_local)) FILTER (category = 'TARIFA') AS base_cop,
        sum(round(amount_local)) FILTER (category <> 'TARIFA') AS extras_cop,
        sum(round(amount_local)) AS gross_cop,
        sum(round(reserved)) AS prepaid,
        sum(round(amount_local - reserved)) AS counter,
        sum(round(amount_local)) FILTER (bucket = 'M') AS main,
        sum(round(amount_local)) FILTER (bucket = 'S') AS secondary
    FROM lines GROUP BY contract_id),
header AS (
    SELECT contract_id, round(coalesce(discount_local, 0)) AS discount_cop, round(net_local) AS net_cop,
        round(vat::DECIMAL(25, 2) * fx_rate) AS vat_cop,
        round(discount_main::DECIMAL(25, 2) * fx_rate) AS main_discount,
        round(discount_secondary::DECIMAL(25, 2) * fx_rate) AS secondary_discount
    FROM current_rentals)
SELECT contract_id, base_cop, extras_cop, gross_cop, discount_cop, net_cop, vat_cop,
    net_cop + vat_cop AS total_cop,
    prepaid - coalesce(main_discount, 0) AS prepaid_cop,
    coalesce(counter, 0) - coalesce(secondary_discount, 0) AS counter_cop,
    coalesce(main, 0) - coalesce(main_discount, 0) AS paid_main_cop,
    coalesce(secondary, 0) - coalesce(secondary_discount, 0) AS paid_secondary_cop
FROM sums LEFT JOIN header USING (contract_id)
