WITH changes AS (
    SELECT customer_id, segment FROM stg_customers WHERE NOT processed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY staging_id DESC) = 1
)
SELECT customer_key, d.customer_id, if(c.customer_id IS NULL, d.segment, c.segment) AS segment,
       if(c.customer_id IS NULL, NULL, d.segment) AS previous_segment,
       c.customer_id IS NOT NULL AS shifted
FROM dim_customer d LEFT JOIN changes c
  ON c.customer_id = d.customer_id AND d.is_current AND c.segment IS DISTINCT FROM d.segment
