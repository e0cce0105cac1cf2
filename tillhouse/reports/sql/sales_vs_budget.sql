SELECT year, month, month_name, region, sum(total)::DECIMAL(28,2) AS sales,
       sum(budget_sales)::DECIMAL(28,2) AS budget, (sales - budget)::DECIMAL(28,2) AS variance,
       variance::DOUBLE * 100 / nullif(budget, 0)::DOUBLE AS variance_pct
FROM $dated_sales JOIN dim_store USING (store_key) LEFT JOIN fact_budget USING (date_key, store_key)
WHERE is_current
GROUP BY year, month, month_name, region
ORDER BY year, month, region
