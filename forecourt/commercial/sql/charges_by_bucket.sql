-- The ledger by accounting group, then discount and net from the closing totals.
SELECT row_no, row_label,
    coalesce(sum(counter_usd), 0) AS counter_usd, coalesce(sum(prepaid_usd), 0) AS prepaid_usd,
    coalesce(sum(amount_usd), 0) AS total_usd,
    coalesce(sum(counter_cop), 0) AS counter_cop, coalesce(sum(prepaid_cop), 0) AS prepaid_cop,
    coalesce(sum(amount_cop), 0) AS total_cop
FROM (VALUES (1, 'VENTAS'), (2, 'COBERTURAS'), (3, 'ADICIONALES'), (4, 'TAX (Y)'), (5, 'SUBTOTAL'))
    t(row_no, row_label)
LEFT JOIN charge_ledger ON row_label IN (ledger_group, 'SUBTOTAL')
GROUP BY ALL
UNION ALL
SELECT 6, 'DISCOUNT', 0, 0, -coalesce(sum(discount_usd), 0), 0, 0, -coalesce(sum(discount_cop), 0)
FROM closing_totals
UNION ALL
SELECT 7, 'NET', 0, 0, coalesce(sum(net_usd), 0), 0, 0, coalesce(sum(net_cop), 0) FROM closing_totals
