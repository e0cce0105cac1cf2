SELECT store_key, year, month, sum(total)::DECIMAL(28,2) AS sales,
       count(DISTINCT ticket_id) AS tickets, sales::DOUBLE / nullif(tickets, 0) AS avg_ticket,
       sum(quantity)::DOUBLE / nullif(tickets, 0) AS units_per_ticket,
       sum(margin)::DOUBLE * 100 / nullif(sales, 0)::DOUBLE AS margin_pct
FROM $dated_sales
GROUP BY store_key, year, month
