WITH counted AS (
    SELECT *, (SELECT nullif(count(DISTINCT ticket_id), 0) FROM fact_sales) AS all_tickets
    FROM $weekday_kpis
)
SELECT weekday_name, tickets, sales, avg_line,
       ((tickets * 20000 + all_tickets) // (2 * all_tickets) * 0.01)::DECIMAL(10,2) AS ticket_pct
FROM counted
ORDER BY weekday
