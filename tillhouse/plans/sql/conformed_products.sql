WITH checked AS (
    SELECT *, nullif(concat_ws(',',
               if(length(brand) > 100, 'brand', NULL),
               if(category IS NULL OR length(category) > 100, 'category', NULL),
               if(length(color) > 50, 'color', NULL),
               if(length(description) > 500, 'description', NULL),
               if(length(model) > 50, 'model', NULL),
               if(name IS NULL OR length(name) > 200, 'name', NULL),
               if(product_id IS NULL, 'product_id', NULL),
               if(length(size) > 20, 'size', NULL),
               if(sku IS NULL OR length(sku) > 50, 'sku', NULL),
               if(length(status) > 20, 'status', NULL),
               if(length(subcategory) > 100, 'subcategory', NULL),
               if(length(supplier) > 200, 'supplier', NULL),
               if(updated_at IS NULL, 'valid_from', NULL)), '') AS bad_columns
    FROM stg_products
)
SELECT staging_id, bad_columns IS NULL AS accepted, bad_columns, sku, status,
       NULL::DECIMAL(10,2) AS weight, updated_at::DATE AS valid_from, true AS is_current,
       1 AS version, TIMESTAMP '2025-12-01' AS created_at
FROM checked
