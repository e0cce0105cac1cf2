SELECT customer_id, full_name, segment, city, count(DISTINCT ticket_id) AS tickets,
       sum(quantity)::DECIMAL(28,4) AS units, sum(total)::DECIMAL(28,2) AS sales,
       sales::DOUBLE / count(*) AS avg_line, min(date) AS first_purchase, max(date) AS last_purchase
FROM $dated_sales JOIN dim_customer USING (customer_key)
WHERE is_current
GROUP BY customer_id, full_name, segment, city
ORDER BY sales DESC, customer_id, full_name, segment NULLS FIRST, city NULLS FIRST
LIMIT 20
