WITH held(check_name, key_value) AS (
    SELECT 'sku', sku FROM dim_product WHERE is_current
    UNION ALL SELECT 'product_id', product_id::VARCHAR FROM dim_product WHERE is_current
    UNION ALL SELECT 'customer_id', customer_id::VARCHAR FROM dim_customer WHERE is_current
    UNION ALL SELECT 'store_code', store_code FROM dim_store WHERE is_current
    UNION ALL SELECT 'store_id', store_id::VARCHAR FROM dim_store WHERE is_current
    UNION ALL SELECT 'employee_id', employee_id::VARCHAR FROM dim_employee WHERE is_current
    UNION ALL SELECT 'sales_key', sales_key::VARCHAR FROM fact_sales
    UNION ALL SELECT 'ticket_line', ticket_id || '|' || ticket_line FROM fact_sales
    UNION ALL SELECT 'stock_day', date_key || '|' || product_key || '|' || store_key FROM fact_inventory
)
SELECT check_name, key_value, count(*) AS row_count
FROM held
WHERE key_value IS NOT NULL
GROUP BY check_name, key_value
HAVING count(*) > 1
