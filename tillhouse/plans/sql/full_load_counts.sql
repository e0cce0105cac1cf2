WITH products AS (SELECT * FROM $merged_products),
customers AS (SELECT * FROM $merged_customers),
stores AS (SELECT * FROM $merged_stores),
lines AS (SELECT * FROM $valid_lines WHERE NOT processed),
steps(step, step_no, pending, accepted, inserted, updated, linked_lines) AS (
    SELECT 'products', 1, (SELECT count(*) FROM stg_products WHERE NOT processed),
           (SELECT count(*) FROM $acceptable_products),
           count(*) FILTER (outcome = 'inserted'), count(*) FILTER (outcome = 'closed'),
           (SELECT count(*) FROM lines
            WHERE product_id IN (SELECT product_id FROM products WHERE outcome = 'inserted'))
    FROM products
    UNION ALL
    SELECT 'customers', 2, (SELECT count(*) FROM stg_customers WHERE NOT processed),
           (SELECT count(customer_id || full_name) FROM stg_customers WHERE NOT processed),
           count(*) FILTER (outcome = 'inserted'), count(*) FILTER (outcome = 'closed'),
           (SELECT count(*) FROM lines
            WHERE customer_id IN (SELECT customer_id FROM customers WHERE outcome = 'inserted'))
    FROM customers
    UNION ALL
    SELECT 'stores', 3, (SELECT count(*) FROM stg_stores WHERE NOT processed),
           (SELECT count(store_id) FROM $complete_stores WHERE NOT processed),
           count(*) FILTER (outcome = 'inserted'), count(*) FILTER (outcome = 'closed'),
           (SELECT count(*) FROM lines
            WHERE store_id IN (SELECT store_id FROM stores WHERE outcome = 'inserted'))
    FROM stores
    UNION ALL
    SELECT 'sales', 4, (SELECT count(*) FROM stg_sales WHERE NOT processed), count(*), count(*), 0, NULL
    FROM lines
)
SELECT step, step_no, pending, pending - accepted AS rejected, inserted, updated, linked_lines,
       'ETL_COMPLETO_20251201' AS batch_id
FROM steps
