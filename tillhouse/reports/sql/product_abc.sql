WITH skus AS (
    SELECT sku, sum(total)::DECIMAL(28,2) AS sales
    FROM fact_sales JOIN dim_product USING (product_key)
    GROUP BY sku
    HAVING sales > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(sales) OVER best_first AS so_far,
           sum(sales) OVER () AS all_sales
    FROM skus
    WINDOW best_first AS (ORDER BY sales DESC, sku)
)
SELECT sku, place, sales, so_far::DOUBLE * 100 / all_sales::DOUBLE AS cumulative_pct,
       CASE WHEN (so_far - sales) * 100 < all_sales * 80 THEN 'A'
            WHEN (so_far - sales) * 100 < all_sales * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
