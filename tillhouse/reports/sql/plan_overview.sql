SELECT date_key,
       CASE WHEN product_key IS NOT NULL THEN 'product'
            WHEN category_key IS NOT NULL THEN 'category' ELSE 'store' END AS plan_level,
       count(*) AS lines, count(DISTINCT store_key) AS stores,
       sum(budget_sales)::DECIMAL(28,2) AS budget_sales,
       sum(budget_margin)::DECIMAL(28,2) AS budget_margin
FROM fact_budget
GROUP BY date_key, plan_level
