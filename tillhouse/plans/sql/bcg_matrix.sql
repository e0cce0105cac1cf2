WITH periods AS (
    SELECT product_key, total, date_key >= 20250600 AS is_recent,
           date_key BETWEEN 20250300 AND 20250599 AS is_previous
    FROM fact_sales
)
SELECT * FROM $growth_share_classes ORDER BY sales DESC, product_key
