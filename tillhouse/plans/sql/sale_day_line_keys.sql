WITH lines AS (SELECT *, sold_at::DATE AS sold_on FROM stg_sales WHERE sold_at IS NOT NULL)
SELECT staging_id, (year(sold_on) * 10000 + month(sold_on) * 100 + day(sold_on))::INT AS date_key,
       coalesce((SELECT max(product_key) FROM dim_product d WHERE d.product_id = s.product_id
                 AND sold_on BETWEEN valid_from AND coalesce(valid_to, sold_on)), 1) AS product_key,
       (SELECT max(customer_key) FROM dim_customer d WHERE d.customer_id = s.customer_id
        AND sold_on BETWEEN valid_from AND coalesce(valid_to, sold_on)) AS customer_key,
       coalesce((SELECT max(store_key) FROM dim_store d WHERE d.store_id = s.store_id
                 AND sold_on BETWEEN valid_from AND coalesce(valid_to, sold_on)), 1) AS store_key,
       (SELECT max(employee_key) FROM dim_employee d WHERE d.employee_id = s.employee_id
        AND sold_on BETWEEN valid_from AND coalesce(valid_to, sold_on)) AS employee_key
FROM lines s
