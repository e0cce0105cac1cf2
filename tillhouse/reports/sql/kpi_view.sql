SELECT year, month, quarter, region, category, sum(total)::DECIMAL(28,2) AS sales,
       sum(quantity)::DECIMAL(28,4) AS units, count(DISTINCT ticket_id) AS tickets,
       count(DISTINCT customer_key) AS customers, sales::DOUBLE / nullif(tickets, 0) AS avg_ticket,
       sales::DOUBLE / nullif(units, 0)::DOUBLE AS avg_price,
       sum(margin)::DOUBLE * 100 / nullif(sales, 0)::DOUBLE AS margin_pct,
       sum(margin)::DECIMAL(28,2) AS margin
FROM $current_lines
GROUP BY year, month, quarter, region, category
