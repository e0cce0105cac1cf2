SELECT report, row_count, sales_total::DECIMAL(28,2) AS sales_total
FROM (
    SELECT 'monthly_sales', count(*), sum(sales) FROM $monthly_sales
    UNION ALL SELECT 'quarterly_sales', count(*), sum(sales) FROM $quarterly_sales
    UNION ALL SELECT 'category_sales', count(*), sum(sales) FROM $category_sales
    UNION ALL SELECT 'top_products', count(*), sum(sales) FROM $top_products
    UNION ALL SELECT 'region_sales', count(*), sum(sales) FROM $region_sales
    UNION ALL SELECT 'top_stores', count(*), sum(sales) FROM $top_stores
    UNION ALL SELECT 'customer_segments', count(*), sum(sales) FROM $customer_segments
    UNION ALL SELECT 'top_customers', count(*), sum(sales) FROM $top_customers
    UNION ALL SELECT 'daily_kpis', count(*), sum(sales) FROM $daily_kpis
    UNION ALL SELECT 'weekday_kpis', count(*), sum(sales) FROM $weekday_kpis
    UNION ALL SELECT 'month_over_month', count(*), sum(sales) FROM $month_over_month
    UNION ALL SELECT 'year_over_year', count(*), sum(sales) FROM $year_over_year
    UNION ALL SELECT 'inventory_turnover', count(*), NULL FROM $inventory_turnover
    UNION ALL SELECT 'current_stock', count(*), NULL FROM $current_stock
    UNION ALL SELECT 'sales_vs_budget', count(*), sum(sales) FROM $sales_vs_budget
    UNION ALL SELECT 'bcg_matrix', count(*), sum(sales) FROM $bcg_matrix
    UNION ALL SELECT 'executive_summary', count(*), NULL FROM $executive_summary
) AS reports(report, row_count, sales_total)
