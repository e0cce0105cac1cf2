SELECT staging_id, store_id, ticket_id, ticket_line, total,
       (round(unit_price::DECIMAL(38,2) * quantity, 2) - coalesce(discount, 0)
           + coalesce(tax, 0))::DECIMAL(38,2) AS expected_total,
       (total - expected_total)::DECIMAL(38,2) AS difference
FROM $valid_lines
WHERE NOT processed AND abs(difference) > 0.01
