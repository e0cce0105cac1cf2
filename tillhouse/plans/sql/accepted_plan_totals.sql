SELECT date_key, ['store', 'category', 'product'][level] AS plan_level, count(*) AS lines,
       count(DISTINCT store_key) AS stores, sum(budget_sales)::DECIMAL(28,2) AS budget_sales,
       sum(budget_margin)::DECIMAL(28,2) AS budget_margin
FROM $dated_plan_lines SEMI JOIN dim_store USING (store_key)
WHERE day = 1
GROUP BY date_key, level
