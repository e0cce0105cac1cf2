WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticket_id, ticket_line, date_key, quantity, unit_price, total
                                 ORDER BY staging_id) AS copy_no
    FROM $valid_lines
    WHERE processed
), judged AS (
    SELECT staging_id, copy_no <= (
               SELECT count(*) FROM fact_sales f
               WHERE f.ticket_id IS NOT DISTINCT FROM s.ticket_id
                 AND f.ticket_line IS NOT DISTINCT FROM s.ticket_line AND f.date_key = s.date_key
                 AND f.quantity = s.quantity AND f.unit_price = s.unit_price AND f.total = s.total
           ) AS in_fact
    FROM ranked s
)
SELECT batch_id, count(*) AS staged, count(*) FILTER (in_fact IS NULL) AS invalid,
       count(*) FILTER (in_fact) AS found, count(*) FILTER (NOT in_fact) AS missing,
       coalesce(sum(total) FILTER (in_fact), 0)::DECIMAL(28,2) AS found_sales,
       coalesce(sum(total) FILTER (NOT in_fact), 0)::DECIMAL(28,2) AS missing_sales
FROM stg_sales LEFT JOIN judged USING (staging_id)
WHERE processed
GROUP BY batch_id
