-- Pending products that are complete and whose margin percent fits its column.
WITH priced AS (
    SELECT *, nullif(sale_price * 100, 0)::BIGINT AS price,
           ((sale_price - coalesce(cost_price, 0)) * 100)::BIGINT AS gain,
           (20000 * gain + sign(gain) * abs(price)) // (2 * price) AS hundredths
    FROM stg_products
    WHERE NOT processed AND product_id IS NOT NULL AND sku IS NOT NULL AND name IS NOT NULL
      AND category IS NOT NULL AND updated_at IS NOT NULL
)
SELECT *, (hundredths * 0.01)::DECIMAL(5,2) AS margin_pct
FROM priced
WHERE hundredths IS NULL OR abs(hundredths) <= 99999
