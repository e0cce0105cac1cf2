WITH RECURSIVE staff AS (
    SELECT employee_id, supervisor_id FROM dim_employee WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY employee_key DESC) = 1
), sold AS (
    SELECT employee_id AS member, sum(total) AS sales
    FROM fact_sales JOIN dim_employee USING (employee_key)
    GROUP BY employee_id
), placed AS (
    SELECT employee_id, employee_id AS top_id, 0 AS depth FROM staff
    WHERE supervisor_id IS NULL OR supervisor_id NOT IN (SELECT employee_id FROM staff)
    UNION ALL
    SELECT s.employee_id, p.top_id, p.depth + 1
    FROM placed p JOIN staff s ON s.supervisor_id = p.employee_id
), teams AS (
    SELECT employee_id, employee_id AS member FROM staff
    UNION
    SELECT t.employee_id, s.employee_id FROM teams t JOIN staff s ON s.supervisor_id = t.member
)
SELECT employee_id, top_id, depth, count(*) AS team_size,
       coalesce(sum(sales) FILTER (member = employee_id), 0)::DECIMAL(28,2) AS own_sales,
       coalesce(sum(sales), 0)::DECIMAL(28,2) AS team_sales
FROM teams LEFT JOIN sold USING (member) LEFT JOIN placed USING (employee_id)
GROUP BY employee_id, top_id, depth
