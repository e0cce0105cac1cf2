SELECT staging_id,
       (SELECT coalesce(max(sales_key), 0) FROM fact_sales)
           + row_number() OVER (ORDER BY sold_at NULLS FIRST, staging_id) AS sales_key
FROM stg_sales
WHERE NOT processed
