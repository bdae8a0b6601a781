-- Each rental with everything that describes it.
SELECT r.contract_id, if(r.reservation_id > 0, r.reservation_id, NULL) AS reservation_id,
    s.status || ' - ' || s.outcome AS reservation_state,
    b.branch_name, e.branch_name AS return_branch_name, v.plate,
    trim(coalesce(v.brand, '') || ' ' || coalesce(v.model_name, ''), ' ') AS vehicle,
    s.vehicle_class AS reserved_class,
    CASE WHEN s.vehicle_class = r.vehicle_class THEN 'MATCH' ELSE
        CASE sign(strpos('MECISRFPL', (r.vehicle_class || '?')[1])
                - strpos('MECISRFPL', (s.vehicle_class || '?')[1]))
            WHEN 1 THEN 'UPGRADE' WHEN -1 THEN 'DOWNGRADE' WHEN 0 THEN 'CAMBIO_LATERAL' END
    END AS class_change,
    s.campaign, p.party_id IS NOT NULL AS is_b2b, p.party_name AS partner_name, a.party_name AS agency_name,
    channel, subchannel, channel_detail,
    CASE WHEN s.prepaid = 1 THEN 'CENTRAL_PREPAY' WHEN r.agency_type = 'Wholesaler' THEN 'WHOLESALER'
        ELSE 'COUNTER' END AS collection_channel
FROM current_rentals r
LEFT JOIN contract_channels USING (contract_id)
LEFT JOIN current_reservations s ON s.reservation_id = r.reservation_id AND s.reservation_id > 0
LEFT JOIN branches b ON b.branch_id = r.branch_id
LEFT JOIN branches e ON e.branch_id = r.return_branch_id
LEFT JOIN vehicles v ON v.vehicle_id = r.vehicle_id
LEFT JOIN parties p ON p.party_id = r.customer_id AND p.party_id > 0 AND p.party_kind = 'partner'
LEFT JOIN parties a ON a.party_id = r.agency_id AND a.party_kind = 'agency'
