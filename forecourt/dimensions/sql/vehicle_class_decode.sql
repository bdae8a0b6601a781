-- Every vehicle class in use, with the meaning of its letters.
WITH codes AS (
    SELECT vehicle_class FROM rentals
    UNION SELECT vehicle_class FROM reservations
    UNION SELECT vehicle_class FROM vehicles),
letters AS (
    SELECT vehicle_class, if(length(vehicle_class) = 4,
        translate(vehicle_class, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), NULL) AS code
    FROM codes WHERE vehicle_class IS NOT NULL),
meanings AS (
    SELECT vehicle_class,
        ['Mini', 'Economy', 'Compact', 'Intermediate', 'Standard', 'Fullsize', 'Premium', 'Luxury',
            'Oversize', 'Special'][strpos('MECISFPLOX', translate(code[1], 'NHDJRGUW', 'MECISFPL'))]
            || if(contains('NHDJRGUW', code[1]), ' Elite', '') AS class_size,
        ['2-3 puertas', '2-4 puertas', '4-5 puertas', 'Wagon', 'Van', 'Limousine', 'Sport', 'Convertible',
            'SUV', 'Open Air', 'Especial', 'Especial', 'Pickup regular', 'Pickup cabina extendida', 'Coupe',
            'Monospace', 'Recreational', 'Motorhome', '2 ruedas', 'Roadster', 'Crossover', 'Truck'
        ][strpos('BCDWVLSTFJXZPQEMRHYNGK', code[2])] AS body,
        ['Manual', 'Manual 4WD', 'Manual AWD', 'Automatica', 'Automatica 4WD', 'Automatica AWD'
        ][strpos('MNCABD', code[3])] AS gearbox,
        ['Gasolina', 'Diesel', 'Hibrido', 'Electrico', 'LPG/GLP', 'Hidrogeno', 'Multi-fuel',
            'Hibrido enchufable', 'Etanol'
        ][strpos('RDHELAMVU', code[4]) + strpos('NQICSBFZX', code[4])] AS fuel,
        CASE WHEN contains('RDHELAMVU', code[4]) THEN true
            WHEN contains('NQICSBFZX', code[4]) THEN false END AS air_conditioning
    FROM letters)
SELECT *, coalesce(nullif(concat_ws(' · ', class_size, body, gearbox, fuel), ''),
    nullif(vehicle_class, '')) AS class_label
FROM meanings
