-- The last stock count of each product, store and calendar day.
SELECT * FROM fact_inventory JOIN $calendar_days USING (date_key)
QUALIFY row_number() OVER (PARTITION BY product_key, store_key, date ORDER BY inventory_key DESC) = 1
