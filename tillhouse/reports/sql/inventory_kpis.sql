-- Means are carried as whole numbers of 10^-19 units, so that their sum is exact.
WITH shelves AS (
    SELECT store_key, year, month,
           first(opening_stock ORDER BY date_key, inventory_key) AS opening,
           last(closing_stock ORDER BY date_key, inventory_key) AS closing,
           (sum(closing_stock) * 20000000000000000000 + sign(sum(closing_stock)) * count(*))
               // (2 * count(*)) AS mean,
           sum(units_sold) AS sold, sum(shrinkage) AS lost
    FROM fact_inventory JOIN $calendar_days USING (date_key)
    GROUP BY store_key, year, month, product_key
)
SELECT store_key, year, month, sum(opening)::BIGINT AS opening_stock,
       sum(closing)::BIGINT AS closing_stock,
       CASE WHEN abs(sum(mean)) > count(*) THEN (sum(mean) || 'e-19')::DOUBLE ELSE 0 END AS mean_stock,
       sum(sold)::BIGINT AS units_sold, sum(lost)::BIGINT AS shrinkage,
       units_sold / nullif(mean_stock, 0) AS turnover,
       closing_stock::DOUBLE * 30 / nullif(units_sold, 0) AS days_of_inventory,
       shrinkage::DOUBLE * 100 / nullif(opening_stock, 0) AS shrinkage_pct
FROM shelves
GROUP BY store_key, year, month
