WITH changes AS (SELECT * FROM $customer_changes),
earlier AS (
    SELECT d.*, c.customer_id IS NOT NULL AS closes
    FROM dim_customer d LEFT JOIN changes c
      ON c.customer_id = d.customer_id AND d.is_current AND d.valid_from <= DATE '2025-12-01'
     AND (d.full_name <> c.full_name OR d.email <> c.email OR d.segment <> c.segment)
)
SELECT if(closes, 'closed', 'kept') AS outcome, customer_key AS origin_id, customer_key, customer_id,
       document_number, document_type, full_name, email, phone, birth_date, gender, segment, city,
       registered_on, valid_from, if(closes, DATE '2025-11-30', valid_to) AS valid_to,
       if(closes, false, is_current) AS is_current, version
FROM earlier
UNION ALL
SELECT 'inserted', staging_id,
       (SELECT greatest(max(customer_key), 0) FROM dim_customer) + row_number() OVER (ORDER BY staging_id),
       customer_id, document_number, document_type, full_name, email, phone, birth_date, gender,
       segment, city, registered_on, DATE '2025-12-01', NULL, true, 1
FROM changes ANTI JOIN (FROM earlier WHERE is_current AND NOT closes) USING (customer_id)
