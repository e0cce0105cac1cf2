WITH lines AS (
    SELECT *, min(staging_id) OVER (
               PARTITION BY ticket_id, ticket_line, quantity, unit_price, total, date_key) AS first_id
    FROM $valid_lines
    WHERE NOT processed AND ticket_id IS NOT NULL AND ticket_line IS NOT NULL
)
SELECT l.staging_id, ticket_id, ticket_line, total, min(sales_key) AS loaded_sales_key,
       nullif(first_id, l.staging_id) AS first_staging_id
FROM lines l LEFT JOIN fact_sales USING (ticket_id, ticket_line, quantity, unit_price, total, date_key)
GROUP BY l.staging_id, ticket_id, ticket_line, total, first_id
HAVING min(sales_key) IS NOT NULL OR first_id < l.staging_id
