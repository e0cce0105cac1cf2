WITH figures AS (
    SELECT store_id, year, month, total, margin, ticket_id
    FROM $dated_sales JOIN dim_store USING (store_key)
    UNION ALL BY NAME
    SELECT store_id, year, month, budget_sales
    FROM $dated_plan_lines JOIN dim_store USING (store_key)
    QUALIFY level = min(level) OVER (PARTITION BY store_id, year, month)
    UNION ALL BY NAME
    SELECT store_id, year, month, shrinkage,
           CASE WHEN row_number() OVER (
               PARTITION BY store_id, year, month, product_key ORDER BY date DESC, inventory_key DESC
           ) = 1 THEN closing_stock END AS closing_stock
    FROM fact_inventory JOIN $calendar_days USING (date_key) JOIN dim_store USING (store_key)
)
SELECT store_id, year, month, sum(total)::DECIMAL(28,2) AS sales,
       sum(margin)::DECIMAL(28,2) AS margin,
       CASE WHEN count(total) > 0 THEN count(DISTINCT ticket_id) END AS tickets,
       sum(budget_sales)::DECIMAL(28,2) AS budget,
       sales::DOUBLE * 100 / nullif(budget, 0)::DOUBLE AS attainment_pct,
       sum(shrinkage)::BIGINT AS shrinkage, sum(closing_stock)::BIGINT AS closing_stock
FROM figures
GROUP BY store_id, year, month
