WITH products AS (
    SELECT sku, name, category, sum(units_sold)::BIGINT AS units_sold,
           sum(closing_stock)::BIGINT // count(*) AS avg_stock, sum(shrinkage)::BIGINT AS shrinkage
    FROM fact_inventory JOIN dim_product USING (product_key)
    WHERE is_current
    GROUP BY sku, name, category
)
SELECT sku, name, category, units_sold, avg_stock,
       CASE WHEN avg_stock > 0 THEN units_sold // avg_stock ELSE 0 END AS turnover, shrinkage
FROM products
ORDER BY turnover DESC NULLS LAST, sku, name, category
LIMIT 20
