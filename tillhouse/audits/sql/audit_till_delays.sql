SELECT store_id, count(*) AS lines, count(*) FILTER (days_late > 1) AS late_lines,
       coalesce(sum(total) FILTER (days_late > 1), 0)::DECIMAL(28,2) AS late_sales,
       (max(days_late) FILTER (days_late > 1))::INT AS most_days_late,
       count(*) FILTER (days_late < 0) AS future_lines
FROM (SELECT *, loaded_at::DATE - sold_at::DATE AS days_late FROM $valid_lines)
WHERE loaded_at IS NOT NULL
GROUP BY store_id
