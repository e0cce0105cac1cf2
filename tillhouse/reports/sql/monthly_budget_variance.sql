SELECT year, month, sum(total)::DECIMAL(28,2) AS sales, sum(budget_sales)::DECIMAL(28,2) AS budget,
       (sales - budget)::DOUBLE * 100 / nullif(budget, 0)::DOUBLE AS variance_pct
FROM $dated_sales LEFT JOIN fact_budget USING (date_key)
GROUP BY year, month
