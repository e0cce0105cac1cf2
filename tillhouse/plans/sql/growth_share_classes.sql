-- Classes for a relation `periods` of sales lines that are marked is_recent or is_previous.
-- Amounts are whole cents, so that rounding and comparing are exact.
WITH products AS (
    SELECT product_key, sku, name, category, sum(total)::DECIMAL(28,2) AS sales,
           (sum(total) * 100)::HUGEINT AS cents,
           nullif(sum(sum(total)) OVER () * 100, 0)::HUGEINT AS all_cents,
           (sum(if(is_previous, total, 0)) * 100)::HUGEINT AS base,
           (sum(if(is_recent, total, 0)) * 100)::HUGEINT - base AS gain
    FROM periods JOIN dim_product USING (product_key)
    WHERE is_current
    GROUP BY product_key, sku, name, category
)
SELECT product_key, sku, name, category, sales,
       try_cast(((20000 * cents + sign(cents) * abs(all_cents)) // (2 * all_cents))::DECIMAL(30,0) * 0.01
                AS DECIMAL(10,2)) AS share_pct,
       try_cast(if(base > 0, (20000 * gain + sign(gain) * base) // (2 * base), 0)::DECIMAL(30,0) * 0.01
                AS DECIMAL(10,2)) AS growth_pct,
       CASE WHEN base = 0 OR all_cents IS NULL THEN 'PERRO'
            WHEN (10 * cents - all_cents) * sign(all_cents) >= 0
                THEN if((10 * gain - base) * sign(base) >= 0, 'ESTRELLA', 'VACA')
            ELSE if((10 * gain - base) * sign(base) >= 0, 'INTERROGANTE', 'PERRO') END AS quadrant
FROM products
