WITH amounts AS (
    SELECT year, month, month_name, store_key, total FROM $dated_sales
    UNION ALL BY NAME
    SELECT year, month, month_name, store_key, budget_sales FROM $dated_plan_lines
    QUALIFY level = min(level) OVER (PARTITION BY store_key, year, month)
)
SELECT year, month, month_name, region, sum(total)::DECIMAL(28,2) AS sales,
       sum(budget_sales)::DECIMAL(28,2) AS budget, (sales - budget)::DECIMAL(28,2) AS variance,
       variance::DOUBLE * 100 / nullif(budget, 0)::DOUBLE AS variance_pct,
       sales::DOUBLE * 100 / nullif(budget, 0)::DOUBLE AS attainment_pct
FROM amounts JOIN dim_store USING (store_key)
WHERE is_current
GROUP BY year, month, month_name, region
