WITH catalogue AS (
    SELECT * FROM stg_products WHERE sku IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY staging_id DESC) = 1
)
SELECT sku, row_number() OVER (ORDER BY sku) AS product_key,
       row_number() OVER (ORDER BY sku) AS product_id, name,
       'Producto de ejemplo de la categoría ' || category AS description, category, subcategory,
       brand, sale_price, round(sale_price * 0.7, 2)::DECIMAL(10,2) AS cost_price,
       30::DECIMAL(5,2) AS margin_pct, 'Activo' AS status, DATE '2024-01-01' AS valid_from,
       NULL::DATE AS valid_to, true AS is_current, 1 AS version
FROM catalogue
