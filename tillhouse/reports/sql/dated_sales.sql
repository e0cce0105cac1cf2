-- Sales lines that fall on calendar days, with the attributes of their day.
SELECT * FROM fact_sales JOIN $calendar_days USING (date_key)
