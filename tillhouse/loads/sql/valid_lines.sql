-- Staged till lines that could become facts, whether pending or not, with their date key.
SELECT *, (year(sold_at) * 10000 + month(sold_at) * 100 + day(sold_at))::INT AS date_key
FROM stg_sales
WHERE sold_at IS NOT NULL AND total IS NOT NULL AND quantity > 0 AND unit_price > 0
