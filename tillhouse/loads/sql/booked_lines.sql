-- Valid pending till lines with their current dimension keys, cost and margin.
WITH priced AS (
    SELECT *,
           try_cast(round(unit_price::DECIMAL(38,2) * quantity * 0.7, 2) AS DECIMAL(18,2)) AS total_cost,
           try_cast(round(unit_price::DECIMAL(38,2) * quantity * 0.3, 2) AS DECIMAL(18,2)) AS margin
    FROM $valid_lines
    WHERE NOT processed
)
SELECT s.*,
       CASE WHEN total > 0 THEN margin::DOUBLE * 100 / total::DOUBLE ELSE 0 END AS margin_pct,
       coalesce((SELECT max(product_key) FROM dim_product d
                 WHERE d.is_current AND d.product_id = s.product_id), 1) AS product_key,
       (SELECT max(customer_key) FROM dim_customer d
        WHERE d.is_current AND d.customer_id = s.customer_id) AS customer_key,
       coalesce((SELECT max(store_key) FROM dim_store d
                 WHERE d.is_current AND d.store_id = s.store_id), 1) AS store_key,
       (SELECT max(employee_key) FROM dim_employee d
        WHERE d.is_current AND d.employee_id = s.employee_id) AS employee_key
FROM priced s
