WITH periods AS (
    SELECT product_key, total, date_key BETWEEN 20241101 AND 20250131 AS is_recent,
           date_key BETWEEN 20240801 AND 20241031 AS is_previous
    FROM fact_sales
)
SELECT * FROM $growth_share_classes ORDER BY sales DESC, product_key
