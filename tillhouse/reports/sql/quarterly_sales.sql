SELECT year, quarter, quarter_name, count(DISTINCT ticket_id) AS tickets,
       sum(quantity)::DECIMAL(28,4) AS units, sum(total)::DECIMAL(28,2) AS sales,
       sum(margin)::DECIMAL(28,2) AS margin,
       sum(margin)::DOUBLE * 100 / nullif(sum(total), 0)::DOUBLE AS margin_pct
FROM $dated_sales
GROUP BY year, quarter, quarter_name
ORDER BY year, quarter
