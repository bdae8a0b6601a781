-- What each confirmed charge code stands for.
SELECT * FROM (VALUES
    ('T', 'Time and mileage'),
    ('Y', 'Location fee'),
    ('OW', 'One-way fee'),
    ('OH', 'Out of hours'),
    ('AE', 'Under-25 surcharge'),
    ('DL', 'Delivery'),
    ('CO', 'Collection after the rental'),
    ('CL', 'Collection of the vehicle'),
    ('BF', 'Full coverage'),
    ('LD', 'Loss damage waiver'),
    ('SL', 'Supplemental liability'),
    ('AD', 'Second person allowed to drive'),
    ('CS', 'Child seat'),
    ('BC', 'Road assistance'),
    ('UP', 'Class upgrade'),
    ('PF', 'Prepaid fuel'),
    ('VA', 'Vehicle wash'),
    ('FI', 'Administration fee'),
    ('PP', 'Prepaid difference'),
    ('DC', 'Damage charge'),
    ('RL', 'Late return'),
    ('OT', 'Miscellaneous')) t(charge_code, description)
