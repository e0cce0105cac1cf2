WITH years AS (
    SELECT store_id, year, sum(total)::DECIMAL(28,2) AS sales, sum(margin)::DECIMAL(28,2) AS margin,
           count(DISTINCT date) AS trading_days
    FROM $dated_sales JOIN dim_store USING (store_key)
    GROUP BY store_id, year
), resources AS (
    SELECT store_id, arg_max(sales_area, store_key) AS sales_area,
           arg_max(headcount, store_key) AS headcount
    FROM dim_store
    GROUP BY store_id
)
SELECT *, sales::DOUBLE / trading_days AS sales_per_day,
       sales::DOUBLE / nullif(sales_area, 0)::DOUBLE AS sales_per_square_metre,
       sales::DOUBLE / nullif(headcount, 0) AS sales_per_head
FROM years JOIN resources USING (store_id)
