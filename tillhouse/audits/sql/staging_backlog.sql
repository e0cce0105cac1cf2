WITH arrivals AS (
    SELECT 'sales' AS feed, batch_id, processed, loaded_at FROM stg_sales
    UNION ALL SELECT 'products', batch_id, processed, loaded_at FROM stg_products
    UNION ALL SELECT 'customers', batch_id, processed, loaded_at FROM stg_customers
    UNION ALL SELECT 'stores', batch_id, processed, loaded_at FROM stg_stores
)
SELECT feed, batch_id, count(*) AS staged, count(*) FILTER (NOT processed) AS pending,
       count(*) FILTER (processed) AS done, count(*) FILTER (processed IS NULL) AS unflagged,
       min(loaded_at) FILTER (NOT processed) AS oldest_pending
FROM arrivals
GROUP BY feed, batch_id
