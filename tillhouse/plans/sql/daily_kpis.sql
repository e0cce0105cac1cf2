SELECT date, weekday_name, count(DISTINCT ticket_id) AS tickets,
       count(DISTINCT customer_key) AS customers, sum(quantity)::DECIMAL(28,4) AS units,
       sum(total)::DECIMAL(28,2) AS sales, sales::DOUBLE / nullif(tickets, 0) AS avg_ticket,
       units::DOUBLE / nullif(tickets, 0) AS units_per_ticket,
       sum(margin)::DOUBLE * 100 / nullif(sales, 0)::DOUBLE AS margin_pct
FROM $dated_sales
WHERE date >= DATE '2025-08-01'
GROUP BY date, weekday_name
ORDER BY date
