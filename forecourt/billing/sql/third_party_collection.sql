-- Who collects each billable contract, and the shares with VAT where a third party does.
SELECT contract_id, s.handover_date, d.branch_name, s.plate, collection_channel,
    if(collection_channel = 'COUNTER', NULL, coalesce(nullif(partner_name, ''), nullif(agency_name, '')))
        AS third_party,
    if(collection_channel = 'COUNTER', NULL, prepaid_usd * 1.19) AS third_party_with_vat_usd,
    if(collection_channel = 'COUNTER', NULL, counter_usd * 1.19) AS counter_with_vat_usd,
    total_usd
FROM billable_contracts s JOIN contract_360 d USING (contract_id)
