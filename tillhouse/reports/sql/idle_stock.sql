WITH counts AS (
    SELECT sku, store_id, date, inventory_key, closing_stock, inventory_value, units_sold
    FROM fact_inventory JOIN $calendar_days USING (date_key)
    JOIN dim_product USING (product_key) JOIN dim_store USING (store_key)
), latest AS (
    SELECT *, min(date) OVER (PARTITION BY sku, store_id) AS first_counted_on
    FROM counts
    QUALIFY row_number() OVER (PARTITION BY sku, store_id ORDER BY date DESC, inventory_key DESC) = 1
), movements AS (
    SELECT sku, store_id, date
    FROM $dated_sales JOIN dim_product USING (product_key) JOIN dim_store USING (store_key)
    WHERE quantity > 0
    UNION ALL
    SELECT sku, store_id, date FROM counts WHERE units_sold > 0
), sold AS (
    SELECT sku, store_id, max(date) AS last_sold_on FROM movements GROUP BY sku, store_id
)
SELECT sku, store_id, date AS counted_on, closing_stock, inventory_value, last_sold_on,
       (date - coalesce(last_sold_on, first_counted_on))::INT AS idle_days
FROM latest LEFT JOIN sold USING (sku, store_id)
WHERE closing_stock > 0 AND idle_days >= 90
