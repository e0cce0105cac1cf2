WITH counts AS (
    SELECT sku, store_id, date AS counted_on, i.*
    FROM fact_inventory i JOIN $calendar_days USING (date_key)
    JOIN dim_product USING (product_key) JOIN dim_store USING (store_key)
    QUALIFY row_number() OVER (PARTITION BY sku, store_id, date ORDER BY inventory_key DESC) = 1
), shelf_days AS (
    SELECT sku, store_id, date
    FROM (SELECT sku, store_id, min(counted_on) AS since, max(counted_on) AS until FROM counts GROUP BY ALL)
    JOIN $calendar_days ON date BETWEEN since AND until
)
SELECT d.sku, d.store_id, date, counted_on,
       if(date = counted_on, opening_stock, closing_stock) AS opening_stock,
       if(date = counted_on, receipts, NULL) AS receipts,
       if(date = counted_on, units_sold, NULL) AS units_sold,
       if(date = counted_on, shrinkage, NULL) AS shrinkage, closing_stock, inventory_value
FROM shelf_days d ASOF JOIN counts c ON d.sku = c.sku AND d.store_id = c.store_id AND date >= counted_on
