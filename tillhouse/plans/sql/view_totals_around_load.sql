WITH products AS (SELECT product_key, product_id FROM $merged_products WHERE is_current),
stores AS (SELECT store_key, store_id FROM $merged_stores WHERE is_current),
loaded AS (
    SELECT date_key, product_key, store_key, quantity, total, margin FROM fact_sales
    UNION ALL
    SELECT date_key,
           coalesce((SELECT max(product_key) FROM products p WHERE p.product_id = b.product_id), 1),
           coalesce((SELECT max(store_key) FROM stores t WHERE t.store_id = b.store_id), 1),
           quantity, total, margin
    FROM $booked_lines b
), shown AS (
    SELECT 'before' AS phase, year, month, quantity, total, margin FROM $current_lines
    UNION ALL
    SELECT 'after', year, month, quantity, total, margin
    FROM loaded JOIN $calendar_days USING (date_key)
    JOIN products USING (product_key) JOIN stores USING (store_key)
)
SELECT phase, unnest(['daily_sales_view', 'kpi_view']) AS view_name, year, month,
       sum(quantity)::DECIMAL(28,4) AS units, sum(total)::DECIMAL(28,2) AS sales,
       sum(margin)::DECIMAL(28,2) AS margin
FROM shown
GROUP BY phase, year, month
