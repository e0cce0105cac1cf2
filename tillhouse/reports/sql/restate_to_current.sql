WITH targets AS (
    SELECT sales_key, date_key, total, (product_key, customer_key, store_key) AS booked,
           coalesce((SELECT max(n.product_key) FROM dim_product o JOIN dim_product n USING (sku)
                     WHERE o.product_key = f.product_key AND n.is_current), product_key) AS product,
           coalesce((SELECT max(n.customer_key)
                     FROM dim_customer o JOIN dim_customer n USING (customer_id)
                     WHERE o.customer_key = f.customer_key AND n.is_current), customer_key) AS customer,
           coalesce((SELECT max(n.store_key) FROM dim_store o JOIN dim_store n USING (store_code)
                     WHERE o.store_key = f.store_key AND n.is_current), store_key) AS store
    FROM fact_sales f
)
SELECT sales_key, date_key, product AS product_key, customer AS customer_key, store AS store_key,
       total, booked IS DISTINCT FROM (product, customer, store) AS restated
FROM targets
