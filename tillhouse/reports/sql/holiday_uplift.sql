WITH days AS (
    SELECT region, date, holiday_name, sum(total)::DECIMAL(28,2) AS sales
    FROM $dated_sales JOIN dim_store USING (store_key)
    GROUP BY region, date, holiday_name
), holidays AS (
    SELECT *, (SELECT coalesce(sum(e.sales), 0) FROM days e
               WHERE e.region = d.region AND d.date - e.date IN (7, 14, 21, 28)) AS earlier
    FROM days d
    WHERE holiday_name IS NOT NULL
)
SELECT region, date, holiday_name, sales, earlier::DOUBLE / 4 AS baseline,
       (sales * 4 - earlier)::DOUBLE * 100 / nullif(earlier, 0)::DOUBLE AS uplift_pct
FROM holidays
