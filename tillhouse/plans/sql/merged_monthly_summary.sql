SELECT date_key // 100 AS year_month, store_key, count(*) AS lines,
       sum(quantity)::DECIMAL(28,4) AS units, sum(total)::DECIMAL(28,2) AS sales,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'kept' END AS outcome
FROM (SELECT date_key, store_key, quantity, total, false AS is_new FROM fact_sales
      UNION ALL SELECT date_key, store_key, quantity, total, true FROM $booked_lines)
GROUP BY year_month, store_key
