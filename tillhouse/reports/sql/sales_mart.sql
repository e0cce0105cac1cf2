SELECT sales_key, date_key, date, year, month, weekday,
       CASE WHEN date IS NOT NULL THEN holiday_name IS NOT NULL END AS is_holiday,
       sku, p.name AS product_name, category, subcategory, brand, customer_id, segment,
       store_code, store_name, s.city, region, employee_id, department,
       ticket_id, quantity, discount, tax, total, margin,
       CASE WHEN total > 0 THEN margin::DOUBLE * 100 / total::DOUBLE ELSE 0 END AS margin_pct
FROM fact_sales
LEFT JOIN $calendar_days USING (date_key)
LEFT JOIN dim_product p USING (product_key)
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_store s USING (store_key)
LEFT JOIN dim_employee USING (employee_key)
