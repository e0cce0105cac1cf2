SELECT category, subcategory, count(DISTINCT product_key) AS products,
       sum(quantity)::DECIMAL(28,4) AS units, sum(total)::DECIMAL(28,2) AS sales,
       sum(margin)::DECIMAL(28,2) AS margin,
       sum(margin)::DOUBLE * 100 / nullif(sales, 0)::DOUBLE AS margin_pct,
       sales::DOUBLE / count(*) AS avg_line
FROM fact_sales JOIN dim_product USING (product_key)
WHERE is_current
GROUP BY category, subcategory
ORDER BY sales DESC, category, subcategory NULLS FIRST
