WITH entries AS (
    SELECT DISTINCT ticket_id, date_key, store_key, sku
    FROM fact_sales JOIN dim_product USING (product_key)
    WHERE ticket_id IS NOT NULL AND quantity > 0
), support AS (
    SELECT sku, count(*) AS baskets FROM entries GROUP BY sku
), pairs AS (
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS baskets
    FROM entries a JOIN entries b USING (ticket_id, date_key, store_key)
    WHERE a.sku < b.sku
    GROUP BY a.sku, b.sku
    HAVING count(*) >= 5
)
SELECT sku_a, sku_b, p.baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
       p.baskets::DOUBLE / a.baskets AS confidence,
       p.baskets::DOUBLE * (SELECT count(DISTINCT (ticket_id, date_key, store_key)) FROM entries)
           / (a.baskets::DOUBLE * b.baskets) AS lift
FROM pairs p JOIN support a ON a.sku = sku_a JOIN support b ON b.sku = sku_b
