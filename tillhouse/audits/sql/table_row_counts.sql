SELECT 'DimTime' AS table_name, count(*) AS row_count FROM $calendar_days
UNION ALL SELECT 'DimProducto', count(*) FROM dim_product
UNION ALL SELECT 'DimCliente', count(*) FROM dim_customer
UNION ALL SELECT 'DimTienda', count(*) FROM dim_store
UNION ALL SELECT 'DimEmpleado', count(*) FROM dim_employee
UNION ALL SELECT 'FactVentasDiarias', count(*) FROM fact_sales
