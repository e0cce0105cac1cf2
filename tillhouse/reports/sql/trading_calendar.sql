SELECT date_key, date, day, month, year, quarter, ((month + 5) // 6)::INT AS half, weekday,
       isodow(date) > 5 AS is_weekend, date = last_day(date) AS is_month_end,
       year(date + 1) > year AS is_year_end, week(date)::INT AS iso_week,
       weekday_name, month_name, quarter_name, holiday_name, holiday_name IS NOT NULL AS is_holiday,
       count(sales_key) AS lines, coalesce(sum(total), 0)::DECIMAL(28,2) AS sales
FROM $calendar_days LEFT JOIN fact_sales USING (date_key)
GROUP BY ALL
ORDER BY date_key
