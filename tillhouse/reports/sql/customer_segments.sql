SELECT segment, count(DISTINCT customer_key) AS customers, count(DISTINCT ticket_id) AS tickets,
       sum(total)::DECIMAL(28,2) AS sales, sales::DOUBLE / count(*) AS avg_line,
       sales::DOUBLE / customers AS value_per_customer
FROM fact_sales JOIN dim_customer USING (customer_key)
WHERE is_current
GROUP BY segment
ORDER BY sales DESC, segment NULLS FIRST
