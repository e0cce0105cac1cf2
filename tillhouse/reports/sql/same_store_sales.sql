WITH months AS (
    SELECT store_id, year, month, sum(total) AS sales
    FROM $dated_sales JOIN dim_store USING (store_key)
    GROUP BY store_id, year, month
)
SELECT m.year, m.month, count(*) AS stores, sum(m.sales)::DECIMAL(28,2) AS sales,
       count(e.sales) AS same_stores,
       (sum(m.sales) FILTER (e.sales IS NOT NULL))::DECIMAL(28,2) AS same_store_sales,
       sum(e.sales)::DECIMAL(28,2) AS sales_year_ago,
       (same_store_sales - sales_year_ago)::DOUBLE * 100 / nullif(sales_year_ago, 0)::DOUBLE
           AS growth_pct
FROM months m
LEFT JOIN months e ON e.store_id = m.store_id AND e.year = m.year - 1 AND e.month = m.month
GROUP BY m.year, m.month
ORDER BY m.year, m.month
