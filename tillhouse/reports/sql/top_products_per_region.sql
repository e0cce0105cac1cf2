WITH sold AS (
    SELECT region, year, quarter, sku, sum(quantity)::DECIMAL(28,4) AS units,
           sum(total)::DECIMAL(28,2) AS sales
    FROM $dated_sales JOIN dim_product USING (product_key) JOIN dim_store USING (store_key)
    GROUP BY region, year, quarter, sku
)
SELECT region, year, quarter,
       row_number() OVER (PARTITION BY region, year, quarter ORDER BY units DESC, sku)::INT AS place,
       sku, units, sales,
       units::DOUBLE * 100
           / nullif(sum(units) OVER (PARTITION BY region, year, quarter), 0)::DOUBLE AS share_pct
FROM sold
QUALIFY place <= 10
