WITH counts AS (SELECT * FROM $daily_counts)
SELECT c.inventory_key, c.product_key, c.store_key, c.date,
       c.closing_stock::BIGINT - c.opening_stock - coalesce(c.receipts, 0) - coalesce(c.returns, 0)
           - coalesce(c.adjustments, 0) + coalesce(c.issues, 0) + coalesce(c.units_sold, 0)
           + coalesce(c.shrinkage, 0) AS balance_gap,
       c.opening_stock::BIGINT - eve.closing_stock AS carry_gap
FROM counts c LEFT JOIN counts eve
  ON eve.product_key = c.product_key AND eve.store_key = c.store_key AND eve.date = c.date - 1
WHERE balance_gap <> 0 OR carry_gap <> 0
