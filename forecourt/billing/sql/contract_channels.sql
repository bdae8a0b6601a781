-- The greatest value of each channel level of a contract.
SELECT contract_id, max(c.level0) AS channel, max(c.level1) AS subchannel, max(c.level2) AS channel_detail
FROM (SELECT contract_id, unnest(channels) AS c FROM current_rentals)
GROUP BY contract_id
