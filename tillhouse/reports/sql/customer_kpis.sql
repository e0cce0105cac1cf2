SELECT year, quarter, count(DISTINCT customer_key) AS customers,
       sum(total)::DOUBLE / nullif(customers, 0) AS value_per_customer,
       count(DISTINCT ticket_id)::DOUBLE / nullif(customers, 0) AS purchase_frequency
FROM $dated_sales
GROUP BY year, quarter
