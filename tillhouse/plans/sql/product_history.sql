WITH days AS (
    SELECT *, updated_at::DATE AS valid_from, (name, sale_price, category, status) AS state
    FROM stg_products
    WHERE product_id IS NOT NULL AND sku IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL
      AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sku, updated_at::DATE ORDER BY updated_at DESC, staging_id DESC) = 1
), starts AS (
    SELECT * FROM days
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY sku ORDER BY valid_from)
)
SELECT sku, product_id, name, category, sale_price, status, valid_from,
       lead(valid_from) OVER by_day - 1 AS valid_to, valid_to IS NULL AS is_current,
       (row_number() OVER by_day)::INT AS version
FROM starts
WINDOW by_day AS (PARTITION BY sku ORDER BY valid_from)
