WITH buyers AS (
    SELECT customer_id, (DATE '2025-09-01' - max(date))::INT AS recency_days,
           count(DISTINCT ticket_id) AS tickets, sum(total)::DECIMAL(28,2) AS sales
    FROM $dated_sales JOIN dim_customer USING (customer_key)
    WHERE date < DATE '2025-09-01'
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY tickets) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
