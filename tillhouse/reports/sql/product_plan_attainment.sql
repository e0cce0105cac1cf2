WITH planned AS (
    SELECT sku, store_id, year, month, sum(budget_quantity)::DECIMAL(28,4) AS budget_units,
           sum(budget_sales)::DECIMAL(28,2) AS budget
    FROM $dated_plan_lines JOIN dim_product USING (product_key) JOIN dim_store USING (store_key)
    GROUP BY sku, store_id, year, month
), sold AS (
    SELECT sku, store_id, year, month, sum(quantity) AS quantity, sum(total) AS total
    FROM $dated_sales JOIN dim_product USING (product_key) JOIN dim_store USING (store_key)
    GROUP BY sku, store_id, year, month
)
SELECT sku, store_id, year, month,
       if(year * 100 + month < 202509, coalesce(quantity, 0), NULL)::DECIMAL(28,4) AS units,
       budget_units,
       if(year * 100 + month < 202509, coalesce(total, 0), NULL)::DECIMAL(28,2) AS sales, budget,
       units::DOUBLE * 100 / nullif(budget_units, 0)::DOUBLE AS units_pct,
       sales::DOUBLE * 100 / nullif(budget, 0)::DOUBLE AS sales_pct
FROM planned LEFT JOIN sold USING (sku, store_id, year, month)
