SELECT f.* REPLACE (k.product_key AS product_key, k.customer_key AS customer_key,
                    k.store_key AS store_key, k.employee_key AS employee_key)
FROM $new_sales_facts f JOIN $sale_day_line_keys k USING (staging_id)
