SELECT
    store_id,
    department,
    count(*) AS headcount,
    coalesce(sum(base_salary_annual), 0) AS annual_payroll
FROM (
    SELECT * FROM employee_changes
    QUALIFY 1 = row_number() OVER (
        PARTITION BY employee_id ORDER BY effective_date DESC, recorded_at DESC, change_id DESC
    )
)
WHERE change_type <> 'exit'
    AND employee_id NOT IN (SELECT employee_id FROM employee_changes WHERE change_type = 'erase')
GROUP BY store_id, department
