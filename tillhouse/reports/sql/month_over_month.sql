SELECT year, month, sales, tickets, margin, lag(sales) OVER (ORDER BY year, month) AS prev_sales,
       (sales - prev_sales)::DECIMAL(28,2) AS sales_change,
       sales_change::DOUBLE * 100 / nullif(prev_sales, 0)::DOUBLE AS change_pct
FROM $monthly_sales
ORDER BY year, month DESC
