SELECT sku, name, category, brand, sum(quantity)::DECIMAL(28,4) AS units,
       sum(total)::DECIMAL(28,2) AS sales, sum(margin)::DECIMAL(28,2) AS margin,
       count(DISTINCT store_key) AS stores
FROM fact_sales JOIN dim_product USING (product_key)
WHERE is_current
GROUP BY sku, name, category, brand
ORDER BY units DESC, sku, name, category, brand NULLS FIRST
LIMIT 20
