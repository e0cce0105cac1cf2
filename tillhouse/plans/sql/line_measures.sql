SELECT staging_id, quantity, unit_price, total, total_cost, margin, margin_pct FROM $booked_lines
