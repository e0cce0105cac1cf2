-- The last complete pending row of each customer.
SELECT * FROM stg_customers
WHERE NOT processed AND customer_id IS NOT NULL AND full_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY staging_id DESC) = 1
