WITH versions(dimension, version_key, member, valid_from, valid_to, is_current) AS (
    SELECT 'product', product_key, sku, valid_from, valid_to, is_current FROM dim_product
    UNION ALL
    SELECT 'customer', customer_key, customer_id::VARCHAR, valid_from, valid_to, is_current
    FROM dim_customer
    UNION ALL
    SELECT 'store', store_key, store_code, valid_from, valid_to, is_current FROM dim_store
    UNION ALL
    SELECT 'employee', employee_key, employee_id::VARCHAR, valid_from, valid_to, is_current
    FROM dim_employee
), covered AS (
    SELECT *, max(coalesce(valid_to, DATE 'infinity')) OVER (
               PARTITION BY dimension, member ORDER BY valid_from, version_key
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cover
    FROM versions
    WHERE valid_to IS NULL OR valid_to >= valid_from
)
SELECT dimension, version_key, 'flag' AS problem, member FROM versions
WHERE is_current IS NULL OR is_current = (valid_to IS NOT NULL)
UNION ALL SELECT dimension, version_key, 'empty', member FROM versions WHERE valid_to < valid_from
UNION ALL SELECT dimension, version_key, 'overlap', member FROM covered WHERE valid_from <= cover
UNION ALL SELECT dimension, version_key, 'gap', member FROM covered WHERE valid_from - 1 > cover
