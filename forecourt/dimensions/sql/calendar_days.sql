-- The calendar with its names, holidays and handovers.
SELECT day, strftime(day, '%Y%m%d')::INT AS day_key,
    year(day)::INT AS year, quarter(day)::INT AS quarter, month(day)::INT AS month,
    dayofmonth(day)::INT AS day_of_month, isodow(day)::INT AS weekday, week(day)::INT AS iso_week,
    ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
        'Noviembre', 'Diciembre'][month(day)] AS month_name,
    ['Lunes', 'Martes', 'Miercoles', 'Jueves', 'Viernes', 'Sabado', 'Domingo'][isodow(day)] AS day_name,
    isodow(day) > 5 AS is_weekend,
    CASE strftime(day, '%m-%d')
        WHEN '01-01' THEN 'Anio Nuevo'
        WHEN '05-01' THEN 'Dia del Trabajo'
        WHEN '07-20' THEN 'Dia de la Independencia'
        WHEN '08-07' THEN 'Batalla de Boyaca'
        WHEN '12-08' THEN 'Inmaculada Concepcion'
        WHEN '12-25' THEN 'Navidad' END AS holiday,
    (SELECT count(*) FROM current_rentals WHERE handover_date = day) AS handovers
FROM all_days
