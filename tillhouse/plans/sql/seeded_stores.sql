WITH store_list AS (
    SELECT * FROM $complete_stores
    QUALIFY row_number() OVER (PARTITION BY store_code ORDER BY staging_id DESC) = 1
)
SELECT store_code, row_number() OVER (ORDER BY store_code) AS store_key,
       row_number() OVER (ORDER BY store_code) AS store_id, store_name, store_type, city, province,
       region, 'Ecuador' AS country, 'Activa' AS status, DATE '2024-01-01' AS valid_from,
       NULL::DATE AS valid_to, true AS is_current, 1 AS version
FROM store_list
