SELECT staging_id,
       (SELECT greatest(max(sales_key), 0) FROM fact_sales)
           + row_number() OVER (ORDER BY staging_id) AS sales_key,
       date_key, product_key, customer_key, store_key, employee_key, ticket_id, ticket_line,
       quantity, unit_price, discount, tax, total, total_cost, margin, margin_pct,
       'ETL_20251201_000000' AS batch_id, source_system
FROM $booked_lines
