WITH held AS (
    SELECT customer_id, segment, day
    FROM dim_customer
    JOIN (VALUES (DATE '2024-09-01'), (DATE '2025-09-01')) AS days(day)
        ON day BETWEEN valid_from AND coalesce(valid_to, day)
    QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_id, day)
)
SELECT CASE WHEN a.day IS NULL THEN 'joined' WHEN b.day IS NULL THEN 'left'
            WHEN a.segment IS DISTINCT FROM b.segment THEN 'moved' ELSE 'stayed' END AS change,
       a.segment AS from_segment, b.segment AS to_segment, count(*) AS customers
FROM (FROM held WHERE year(day) = 2024) a
FULL JOIN (FROM held WHERE year(day) = 2025) b USING (customer_id)
GROUP BY ALL
