SELECT staging_id, date_key, product_key, customer_key, store_key, employee_key FROM $booked_lines
