WITH counts AS (SELECT * FROM $daily_counts),
bare AS (SELECT product_key, store_key, date FROM counts WHERE closing_stock <= 0),
firsts AS (FROM bare EXCEPT SELECT product_key, store_key, date + 1 FROM bare),
lasts AS (FROM bare EXCEPT SELECT product_key, store_key, date - 1 FROM bare),
spells AS (
    SELECT product_key, store_key, f.date AS first_day, min(l.date) AS last_day
    FROM firsts f JOIN lasts l USING (product_key, store_key)
    WHERE l.date >= f.date
    GROUP BY product_key, store_key, f.date
)
SELECT s.*, (last_day - first_day + 1)::INT AS days, c.date IS NOT NULL AS restocked
FROM spells s LEFT JOIN counts c
  ON c.product_key = s.product_key AND c.store_key = s.store_key AND c.date = last_day + 1
