WITH days AS (
    SELECT store_id, date, sum(total)::DECIMAL(28,2) AS sales
    FROM $dated_sales JOIN dim_store USING (store_key)
    GROUP BY store_id, date
)
SELECT store_id, d.date, d.sales,
       (sum(e.sales) FILTER (e.date > d.date - 7))::DECIMAL(28,2) AS sales_7d,
       (sum(e.sales) FILTER (e.date > d.date - 28))::DECIMAL(28,2) AS sales_28d,
       (sum(e.sales) FILTER (year(e.date) = year(d.date)))::DECIMAL(28,2) AS sales_ytd,
       max(e.sales) FILTER (e.date = d.date - 364) AS sales_year_ago
FROM days d JOIN days e USING (store_id)
WHERE e.date BETWEEN d.date - 366 AND d.date
GROUP BY store_id, d.date, d.sales
