SELECT * EXCLUDE (units, discounts) FROM $monthly_sales ORDER BY year, month
