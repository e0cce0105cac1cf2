SELECT year, region, category, count(DISTINCT ticket_id) AS tickets,
       count(DISTINCT customer_key) AS customers, sum(quantity)::DECIMAL(28,4) AS units,
       sum(total)::DECIMAL(28,2) AS sales, sum(margin)::DECIMAL(28,2) AS margin
FROM $current_lines
GROUP BY CUBE (year, region, category)
HAVING count(*) > 0
