SELECT region, count(DISTINCT store_key) AS stores, count(DISTINCT ticket_id) AS tickets,
       sum(quantity)::DECIMAL(28,4) AS units, sum(total)::DECIMAL(28,2) AS sales,
       sum(margin)::DECIMAL(28,2) AS margin, sales::DOUBLE / count(*) AS avg_line
FROM fact_sales JOIN dim_store USING (store_key)
WHERE is_current
GROUP BY region
ORDER BY sales DESC, region
