WITH changes AS (
    SELECT * FROM $complete_stores
    WHERE NOT processed AND store_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_code ORDER BY staging_id DESC) = 1
), earlier AS (
    SELECT d.*, c.store_code IS NOT NULL AS closes
    FROM dim_store d LEFT JOIN changes c
      ON c.store_code = d.store_code AND d.is_current AND d.valid_from <= DATE '2025-12-01'
     AND (d.store_name <> c.store_name OR d.status <> c.status)
)
SELECT if(closes, 'closed', 'kept') AS outcome, store_key AS origin_id, store_key, store_id,
       store_code, store_name, store_type, city, province, region, country, status, valid_from,
       if(closes, DATE '2025-11-30', valid_to) AS valid_to,
       if(closes, false, is_current) AS is_current, version
FROM earlier
UNION ALL
SELECT 'inserted', staging_id,
       (SELECT greatest(max(store_key), 0) FROM dim_store) + row_number() OVER (ORDER BY staging_id),
       store_id, store_code, store_name, store_type, city, province, region, 'Ecuador', status,
       DATE '2025-12-01', NULL, true, 1
FROM changes ANTI JOIN (FROM earlier WHERE is_current AND NOT closes) USING (store_code)
