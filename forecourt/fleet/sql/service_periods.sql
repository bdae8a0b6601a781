-- The days from which and until which each vehicle is in service.
SELECT vehicle_id, vehicle_class, nullif(in_date, DATE '1899-12-31') AS since,
    coalesce(nullif(out_date, DATE '1899-12-31'), DATE '9999-12-31') AS until
FROM vehicles WHERE since <= until
