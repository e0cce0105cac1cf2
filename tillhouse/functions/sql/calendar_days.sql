-- The days of 2020 to 2030. Sunday is weekday 1.
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS date,
       day(d)::INT AS day, month(d)::INT AS month, year(d)::INT AS year,
       quarter(d)::INT AS quarter, (dayofweek(d) + 1)::INT AS weekday,
       dayname(d) AS weekday_name, monthname(d) AS month_name, 'T' || quarter(d) AS quarter_name,
       CASE strftime(d, '%m-%d')
           WHEN '01-01' THEN 'Año Nuevo'
           WHEN '05-01' THEN 'Día del Trabajo'
           WHEN '12-06' THEN 'Independencia de Quito'
           WHEN '12-25' THEN 'Navidad'
       END AS holiday_name
FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(d)
