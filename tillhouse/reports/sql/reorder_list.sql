WITH counts AS (
    SELECT sku, store_id, date, closing_stock, min_stock, max_stock, units_sold
    FROM fact_inventory JOIN $calendar_days USING (date_key)
    JOIN dim_product USING (product_key) JOIN dim_store USING (store_key)
    QUALIFY row_number() OVER (PARTITION BY sku, store_id, date ORDER BY inventory_key DESC) = 1
), latest AS (
    SELECT *, sum(coalesce(units_sold, 0)) OVER (
               PARTITION BY sku, store_id ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING
           )::BIGINT AS sold_30d
    FROM counts
    QUALIFY date = max(date) OVER (PARTITION BY sku, store_id)
)
SELECT sku, store_id, date AS counted_on, closing_stock, min_stock,
       CASE WHEN max_stock < closing_stock THEN 0 ELSE max_stock::BIGINT - closing_stock END
           AS order_quantity,
       sold_30d, closing_stock::DOUBLE * 30 / nullif(sold_30d, 0) AS days_of_inventory
FROM latest
WHERE closing_stock <= min_stock
