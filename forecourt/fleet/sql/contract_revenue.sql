-- Each rental's pesos over all revisions and over its live lines.
SELECT contract_id, branch_id, handover_date,
    (SELECT coalesce(sum(amount_local), 0) FROM current_rental_charges c WHERE c.contract_id = r.contract_id)
        AS revenue_local,
    (SELECT coalesce(sum(amount_local), 0) FROM live_rental_lines l WHERE l.contract_id = r.contract_id)
        AS live_revenue_local
FROM current_rentals r
