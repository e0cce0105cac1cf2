SELECT store_code, store_name, city, sum(closing_stock)::BIGINT AS stock,
       sum(inventory_value)::DECIMAL(28,2) AS inventory_value, count(DISTINCT product_key) AS products
FROM fact_inventory JOIN dim_store USING (store_key)
WHERE is_current AND date_key = (SELECT max(date_key) FROM $daily_counts)
GROUP BY store_code, store_name, city
ORDER BY stock DESC, store_code, store_name, city
