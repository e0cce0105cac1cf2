WITH costed AS (
    SELECT year, month, category, cost_price, margin,
           round((unit_price::DECIMAL(38,2) - cost_price) * quantity - coalesce(discount, 0), 2) AS earned
    FROM $dated_sales JOIN dim_product USING (product_key)
)
SELECT year, month, category, count(*) AS lines, count(cost_price) AS costed_lines,
       (sum(margin) FILTER (cost_price IS NOT NULL))::DECIMAL(28,2) AS booked_margin,
       try_cast(sum(earned) AS DECIMAL(28,2)) AS true_margin,
       count(*) FILTER (earned < 0) AS loss_lines
FROM costed
GROUP BY year, month, category
