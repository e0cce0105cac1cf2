WITH lines AS (
    SELECT customer_id, date, total,
           date_trunc('month', min(date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM $dated_sales JOIN dim_customer USING (customer_key)
    WHERE date < DATE '2025-09-01'
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers::DOUBLE * 100 / cohort_size AS retention_pct, sum(total)::DECIMAL(28,2) AS sales
FROM lines JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
