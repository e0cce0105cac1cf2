-- Plan lines that fall on calendar days; the lower the level, the coarser the plan.
SELECT *, CASE WHEN product_key IS NOT NULL THEN 3 WHEN category_key IS NOT NULL THEN 2 ELSE 1 END
              AS level
FROM fact_budget JOIN $calendar_days USING (date_key)
