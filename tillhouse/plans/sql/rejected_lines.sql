SELECT staging_id,
       concat_ws(',', if(sold_at IS NULL, 'no_sale_time', NULL),
                 if(quantity IS NULL OR quantity <= 0, 'bad_quantity', NULL),
                 if(unit_price IS NULL OR unit_price <= 0, 'bad_price', NULL),
                 if(total IS NULL, 'no_total', NULL)) AS reasons,
       sold_at, ticket_id, store_id, quantity, unit_price, total, batch_id
FROM stg_sales
WHERE NOT processed AND reasons <> ''
