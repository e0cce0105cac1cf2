WITH changes AS (
    SELECT *, updated_at::DATE AS effective FROM $acceptable_products
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY updated_at DESC, staging_id DESC) = 1
), earlier AS (
    SELECT d.*, c.effective, c.sku IS NOT NULL AS closes
    FROM dim_product d LEFT JOIN changes c
      ON c.sku = d.sku AND d.is_current AND d.valid_from <= c.effective
     AND (d.name <> c.name OR d.sale_price <> c.sale_price OR d.category <> c.category
          OR d.status <> c.status)
)
SELECT if(closes, 'closed', 'kept') AS outcome, product_key AS origin_id, product_key, product_id,
       sku, name, description, category, subcategory, brand, cost_price, sale_price, margin_pct,
       supplier, status, valid_from, if(closes, effective - 1, valid_to) AS valid_to,
       if(closes, false, is_current) AS is_current, version + closes::INT AS version
FROM earlier
UNION ALL
SELECT 'inserted', staging_id,
       (SELECT greatest(max(product_key), 0) FROM dim_product) + row_number() OVER (ORDER BY staging_id),
       product_id, sku, name, description, category, subcategory, brand, cost_price, sale_price,
       margin_pct, supplier, status, effective, NULL, true, 1
FROM changes ANTI JOIN (FROM earlier WHERE is_current AND NOT closes) USING (sku)
