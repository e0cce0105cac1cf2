WITH lines AS (SELECT * FROM $valid_lines WHERE NOT processed),
unresolved(dimension, source_id, staged, retired, total) AS (
    SELECT 'product', product_id,
           product_id IN (SELECT product_id FROM stg_products WHERE NOT processed),
           product_id IN (SELECT product_id FROM dim_product), total
    FROM lines ANTI JOIN (FROM dim_product WHERE is_current) USING (product_id)
    UNION ALL
    SELECT 'customer', customer_id,
           customer_id IN (SELECT customer_id FROM stg_customers WHERE NOT processed),
           customer_id IN (SELECT customer_id FROM dim_customer), total
    FROM lines ANTI JOIN (FROM dim_customer WHERE is_current) USING (customer_id)
    UNION ALL
    SELECT 'store', store_id, store_id IN (SELECT store_id FROM stg_stores WHERE NOT processed),
           store_id IN (SELECT store_id FROM dim_store), total
    FROM lines ANTI JOIN (FROM dim_store WHERE is_current) USING (store_id)
    UNION ALL
    SELECT 'employee', employee_id, false, employee_id IN (SELECT employee_id FROM dim_employee), total
    FROM lines ANTI JOIN (FROM dim_employee WHERE is_current) USING (employee_id)
)
SELECT dimension, source_id,
       CASE WHEN source_id IS NULL THEN 'no_id' WHEN staged THEN 'staged'
            WHEN retired THEN 'retired' ELSE 'unknown' END AS reason,
       count(*) AS lines, sum(total)::DECIMAL(28,2) AS sales
FROM unresolved
GROUP BY dimension, source_id, reason
