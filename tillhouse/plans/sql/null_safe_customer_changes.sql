WITH changes AS (SELECT * FROM $customer_changes),
closed AS (
    SELECT d.* FROM dim_customer d JOIN changes c USING (customer_id)
    WHERE d.is_current AND d.valid_from <= DATE '2025-12-01'
      AND (d.full_name, d.email, d.phone, d.city, d.segment)
          IS DISTINCT FROM (c.full_name, c.email, c.phone, c.city, c.segment)
)
SELECT 'closed' AS outcome, customer_key AS origin_id, customer_id, full_name, email, phone, city,
       segment, valid_from, DATE '2025-11-30' AS valid_to, false AS is_current, version
FROM closed
UNION ALL
SELECT 'inserted', staging_id, customer_id, full_name, email, phone, city, segment,
       DATE '2025-12-01', NULL, true,
       (SELECT coalesce(max(version), 0) + 1 FROM dim_customer d WHERE d.customer_id = c.customer_id)
FROM changes c
WHERE customer_id NOT IN (
    SELECT customer_id FROM dim_customer ANTI JOIN closed USING (customer_key) WHERE is_current
)
