SELECT weekday, weekday_name, count(DISTINCT ticket_id) AS tickets,
       sum(total)::DECIMAL(28,2) AS sales, sales::DOUBLE / count(*) AS avg_line,
       sales::DOUBLE / nullif(tickets, 0) AS avg_ticket,
       tickets::DOUBLE * 100 / (SELECT nullif(count(DISTINCT ticket_id), 0) FROM fact_sales) AS ticket_pct
FROM $dated_sales
GROUP BY weekday, weekday_name
ORDER BY weekday
