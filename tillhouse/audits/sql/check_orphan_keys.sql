WITH facts AS (
    SELECT 'fact_sales' AS fact_table, date_key, product_key, store_key, customer_key, employee_key
    FROM fact_sales
    UNION ALL SELECT 'fact_inventory', date_key, product_key, store_key, NULL, NULL FROM fact_inventory
    UNION ALL SELECT 'fact_budget', date_key, product_key, store_key, NULL, NULL FROM fact_budget
), orphans(fact_table, key_column, key_value) AS (
    SELECT fact_table, 'date_key', date_key::BIGINT FROM facts ANTI JOIN $calendar_days USING (date_key)
    UNION ALL
    SELECT fact_table, 'product_key', product_key FROM facts ANTI JOIN dim_product USING (product_key)
    UNION ALL
    SELECT fact_table, 'store_key', store_key FROM facts ANTI JOIN dim_store USING (store_key)
    UNION ALL
    SELECT fact_table, 'customer_key', customer_key FROM facts ANTI JOIN dim_customer USING (customer_key)
    UNION ALL
    SELECT fact_table, 'employee_key', employee_key FROM facts ANTI JOIN dim_employee USING (employee_key)
)
SELECT *, count(*) AS row_count FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL
