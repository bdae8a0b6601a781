-- The category of each known charge code, and whether its meaning is confirmed.
SELECT unnest(string_split(codes, ' ')) AS charge_code, category, confirmed
FROM (VALUES
    ('TARIFA', 'T', true),
    ('CONTEXTO', 'Y OW OH AE DL CO CL', true),
    ('COBERTURA', 'BF LD SL', true),
    ('EXTRA', 'AD CS BC UP PF VA', true),
    ('AJUSTE', 'FI PP', true),
    ('PENALIZACION', 'DC RL', true),
    ('OTROS', 'OT', true),
    ('OTROS', 'D9 X BS NV FC RU DV RF', false)) t(category, codes, confirmed)
