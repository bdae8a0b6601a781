-- The valid feed records from 2024 on; the last to arrive wins for each first day.
WITH objects AS (SELECT record_no, if(json_valid(body), body, NULL) AS body FROM fx_feed),
fields AS (
    SELECT record_no,
        try_cast(regexp_extract(body ->> 'vigenciadesde', '^\d{4}-\d\d-\d\d') AS DATE) AS valid_from,
        try_cast(regexp_extract(body ->> 'vigenciahasta', '^\d{4}-\d\d-\d\d') AS DATE) AS valid_to,
        try_cast(regexp_extract(body ->> 'valor', '^\d{1,10}(\.\d{1,4})?$') AS DECIMAL(14, 4)) AS rate,
        coalesce(body ->> 'unidad', 'COP') AS unit
    FROM objects)
SELECT valid_from, valid_to, rate, unit FROM fields
WHERE valid_from >= DATE '2024-01-01' AND valid_to IS NOT NULL AND rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY valid_from ORDER BY record_no DESC) = 1
