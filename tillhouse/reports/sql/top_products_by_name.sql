SELECT name, category, sum(quantity)::DECIMAL(28,4) AS units,
       sum(total)::DECIMAL(28,2) AS sales, sum(margin)::DECIMAL(28,2) AS margin
FROM fact_sales JOIN dim_product USING (product_key)
WHERE is_current
GROUP BY name, category
ORDER BY units DESC, name, category
LIMIT 10
