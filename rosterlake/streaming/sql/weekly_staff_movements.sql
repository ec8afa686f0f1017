SELECT
    effective_date - (isodow(effective_date) - 1)::INT AS week_start,
    department,
    count(*) FILTER (change_type = 'hire') AS hires,
    count(*) FILTER (change_type = 'promotion') AS promotions,
    count(*) FILTER (change_type = 'transfer') AS transfers,
    count(*) FILTER (change_type = 'exit') AS exits,
    count(*) FILTER (recorded_at::DATE - effective_date > 30) AS backdated
FROM (SELECT DISTINCT * FROM employee_changes)
WHERE change_type IN ('hire', 'promotion', 'transfer', 'exit')
GROUP BY week_start, department
