-- Every known or used charge code with its live rental lines.
WITH used AS (
    SELECT charge_code, count(*) AS n, sum(round(amount_local)) AS pesos
    FROM live_rental_lines WHERE charge_code IS NOT NULL GROUP BY charge_code)
SELECT charge_code, description, category, confirmed, coalesce(n, 0) AS lines, coalesce(pesos, 0) AS amount_cop
FROM charge_categories LEFT JOIN charge_descriptions USING (charge_code) FULL JOIN used USING (charge_code)
