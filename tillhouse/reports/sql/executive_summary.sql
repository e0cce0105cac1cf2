-- Figures are whole numbers of their last digit, so that rounding is exact.
WITH totals AS (
    SELECT (sum(total) * 100)::HUGEINT AS sales, (sum(margin) * 100)::HUGEINT AS margin,
           count(DISTINCT ticket_id) AS tickets, round(sum(quantity))::HUGEINT AS units,
           count(DISTINCT customer_key) AS customers, nullif(count(*), 0) AS lines
    FROM fact_sales
), figures(metric, amount, unit, suffix) AS (
    SELECT 'Ventas Totales', sales, 100, '' FROM totals
    UNION ALL SELECT 'Margen Total', margin, 100, '' FROM totals
    UNION ALL SELECT 'Tickets Únicos', tickets, 1, '' FROM totals
    UNION ALL SELECT 'Productos Vendidos', units, 1, '' FROM totals
    UNION ALL SELECT 'Clientes Únicos', customers, 1, '' FROM totals
    UNION ALL SELECT 'Ticket Promedio', (2 * sales + sign(sales) * lines) // (2 * lines), 100, ''
              FROM totals
    UNION ALL SELECT 'Margen Porcentaje',
                     (20000 * margin + sign(margin) * abs(sales)) // nullif(2 * sales, 0), 100, '%'
              FROM totals
)
SELECT metric,
       if(amount < 0, '-', '') || format('{:,}', (abs(amount) // unit)::BIGINT)
           || if(unit = 1, '', '.' || lpad((abs(amount) % 100)::VARCHAR, 2, '0')) || suffix AS value
FROM figures
