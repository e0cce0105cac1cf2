WITH today AS (
    SELECT sku, arg_max(category, product_key) AS category_today
    FROM dim_product WHERE is_current GROUP BY sku
), lines AS (
    SELECT * FROM fact_sales JOIN dim_product USING (product_key) LEFT JOIN today USING (sku)
), as_sold AS (
    SELECT category, sum(total) AS sold, sum(total) FILTER (is_current) AS current_only
    FROM lines GROUP BY category
), restated AS (
    SELECT coalesce(category_today, category) AS category, sum(total) AS moved FROM lines GROUP BY 1
)
SELECT category, coalesce(sold, 0)::DECIMAL(28,2) AS sales_as_sold,
       coalesce(moved, 0)::DECIMAL(28,2) AS sales_restated,
       coalesce(current_only, 0)::DECIMAL(28,2) AS sales_current_only
FROM as_sold FULL JOIN restated USING (category)
