WITH corrections AS (
    SELECT sku, sale_price FROM stg_products WHERE NOT processed
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY updated_at DESC NULLS LAST, staging_id DESC) = 1
)
SELECT product_key, d.sku, if(c.sku IS NULL, d.sale_price, c.sale_price) AS sale_price, margin_pct,
       valid_from, valid_to, is_current, version, c.sku IS NOT NULL AS overwritten
FROM dim_product d LEFT JOIN corrections c ON c.sku = d.sku
