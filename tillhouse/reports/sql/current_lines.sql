-- Sales of current products in current stores on calendar days.
SELECT s.*, category, brand, region, city, store_name
FROM $dated_sales s JOIN dim_product p USING (product_key) JOIN dim_store t USING (store_key)
WHERE p.is_current AND t.is_current
