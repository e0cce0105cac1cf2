WITH years AS (
    SELECT year, sum(total)::DECIMAL(28,2) AS sales, count(DISTINCT ticket_id) AS tickets,
           sum(margin)::DECIMAL(28,2) AS margin, count(DISTINCT customer_key) AS customers
    FROM $dated_sales
    GROUP BY year
)
SELECT *, (sales - lag(sales) OVER by_year)::DECIMAL(28,2) AS sales_change,
       sales_change::DOUBLE * 100 / nullif(lag(sales) OVER by_year, 0)::DOUBLE AS change_pct
FROM years
WINDOW by_year AS (ORDER BY year)
ORDER BY year DESC
