SELECT year, month, month_name, count(DISTINCT ticket_id) AS tickets,
       sum(quantity)::DECIMAL(28,4) AS units, sum(total)::DECIMAL(28,2) AS sales,
       sum(discount)::DECIMAL(28,2) AS discounts, sum(margin)::DECIMAL(28,2) AS margin,
       sum(total)::DOUBLE / count(*) AS avg_line
FROM $dated_sales
GROUP BY year, month, month_name
ORDER BY year, month
