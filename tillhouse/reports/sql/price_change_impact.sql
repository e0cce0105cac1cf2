WITH prices AS (
    SELECT sku, valid_from, arg_max(sale_price, product_key) AS price
    FROM dim_product
    WHERE sale_price IS NOT NULL AND (valid_to IS NULL OR valid_to >= valid_from)
    GROUP BY sku, valid_from
), changes AS (
    SELECT sku, valid_from AS changed_on,
           lag(price) OVER (PARTITION BY sku ORDER BY valid_from) AS old_price, price AS new_price
    FROM prices
    QUALIFY old_price <> new_price
), sold AS (
    SELECT sku, date, quantity FROM $dated_sales JOIN dim_product USING (product_key)
    WHERE date >= DATE '2023-01-01' AND date < DATE '2025-09-01'
)
SELECT sku, changed_on, old_price, new_price,
       coalesce(sum(quantity) FILTER (changed_on - date BETWEEN 1 AND 28), 0)::DECIMAL(28,4)
           AS units_before,
       coalesce(sum(quantity) FILTER (date - changed_on BETWEEN 0 AND 27), 0)::DECIMAL(28,4)
           AS units_after,
       greatest(least(DATE '2025-09-01' - changed_on, 0)
                - greatest(DATE '2023-01-01' - changed_on, -28), 0)::INT AS days_before,
       greatest(least(DATE '2025-09-01' - changed_on, 28)
                - greatest(DATE '2023-01-01' - changed_on, 0), 0)::INT AS days_after,
       (new_price - old_price)::DOUBLE * 100 / nullif(old_price, 0)::DOUBLE AS price_change_pct,
       CASE WHEN days_before = 28 AND days_after = 28
            THEN (units_after - units_before)::DOUBLE * 100 / nullif(units_before, 0)::DOUBLE
       END AS units_change_pct,
       units_change_pct / price_change_pct AS elasticity
FROM changes LEFT JOIN sold USING (sku)
GROUP BY sku, changed_on, old_price, new_price
