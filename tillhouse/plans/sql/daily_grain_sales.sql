SELECT date_key, product_key, store_key, count(*) AS lines, count(DISTINCT ticket_id) AS tickets,
       sum(quantity)::DECIMAL(28,4) AS units, sum(total)::DECIMAL(28,2) AS sales,
       sum(discount)::DECIMAL(28,2) AS discounts, sum(tax)::DECIMAL(28,2) AS taxes,
       sum(margin)::DECIMAL(28,2) AS margin
FROM fact_sales
GROUP BY date_key, product_key, store_key
