WITH coarsest AS (
    SELECT * FROM $dated_plan_lines JOIN dim_store USING (store_key)
    QUALIFY level = min(level) OVER (PARTITION BY store_id, year, month)
), planned AS (
    SELECT store_id, year, month, sum(budget_margin)::DECIMAL(28,2) AS budget_margin,
           sum(operating_expenses)::DECIMAL(28,2) AS operating_expenses
    FROM coarsest
    GROUP BY store_id, year, month
), sold AS (
    SELECT store_id, year, month, sum(margin) AS earned
    FROM $dated_sales JOIN dim_store USING (store_key)
    GROUP BY store_id, year, month
)
SELECT store_id, year, month,
       if(year * 100 + month < 202509, coalesce(earned, 0), NULL)::DECIMAL(28,2) AS margin,
       budget_margin, operating_expenses, (margin - operating_expenses)::DECIMAL(28,2) AS result,
       (budget_margin - operating_expenses)::DECIMAL(28,2) AS budget_result
FROM planned LEFT JOIN sold USING (store_id, year, month)
