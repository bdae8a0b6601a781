-- The planning board for August 2026.
WITH boards AS (
    SELECT vehicle_id, branch_id, fleet_class, list(CASE status
        WHEN 'DISPONIBLE' THEN '' WHEN 'RESERVADO' THEN 'RSV' WHEN 'PYP' THEN 'PYP' WHEN 'PYP_EXENTO' THEN 'EX'
        WHEN 'TALLER' THEN 'TALL' WHEN 'TRANSITO' THEN 'TRAN' WHEN 'LAVADO' THEN 'LAV'
        WHEN 'BLOQUEADO' THEN 'BLOQ'
        ELSE coalesce(left(advisor_id::VARCHAR, 6), right(contract_id::VARCHAR, 6)) END ORDER BY day) AS c
    FROM availability_grid
    WHERE month(day) = 8 AND (branch_id = 5104 AND fleet_class IN ('IDAR', 'SDAR')) IS NOT TRUE
    GROUP BY ALL)
SELECT vehicle_id, branch_id, fleet_class,
    row_number() OVER (PARTITION BY branch_id ORDER BY list_position(
        ['EDMR', 'SDMR', 'CDMR', 'IDAH', 'SDAR', 'CFAR', 'IFAR', 'SFAR', 'RFAR'], fleet_class) NULLS LAST,
        vehicle_id) AS place,
    c[1] AS d01, c[2] AS d02, c[3] AS d03, c[4] AS d04, c[5] AS d05, c[6] AS d06, c[7] AS d07,
    c[8] AS d08, c[9] AS d09, c[10] AS d10, c[11] AS d11, c[12] AS d12, c[13] AS d13, c[14] AS d14,
    c[15] AS d15, c[16] AS d16, c[17] AS d17, c[18] AS d18, c[19] AS d19, c[20] AS d20, c[21] AS d21,
    c[22] AS d22, c[23] AS d23, c[24] AS d24, c[25] AS d25, c[26] AS d26, c[27] AS d27, c[28] AS d28,
    c[29] AS d29, c[30] AS d30, c[31] AS d31
FROM boards
