WITH compared AS (
    SELECT store_key, year, month, coalesce(units_sold, 0) AS counted, coalesce(sum(quantity), 0) AS sold
    FROM $daily_counts LEFT JOIN fact_sales USING (date_key, product_key, store_key)
    GROUP BY inventory_key, store_key, year, month, units_sold
)
SELECT store_key, year, month, count(*) AS product_days, sum(counted)::BIGINT AS stock_units,
       sum(sold)::DECIMAL(28,4) AS till_units, sum(counted - sold)::DECIMAL(28,4) AS difference,
       count(*) FILTER (counted <> sold) AS mismatches
FROM compared
GROUP BY store_key, year, month
