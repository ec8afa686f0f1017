-- uses: roster
WITH source AS (
    SELECT * FROM employee_changes WHERE effective_date >= DATE '2025-01-01'
), winners AS (
    SELECT * FROM source
    WHERE employee_id NOT IN (SELECT employee_id FROM source WHERE change_type = 'erase')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY employee_id ORDER BY effective_date DESC, recorded_at DESC, change_id DESC
    )
), hires AS (
    SELECT employee_id, min(effective_date) AS first_hire
    FROM source WHERE change_type = 'hire' GROUP BY employee_id
)
SELECT
    employee_id, full_name, hire_date, exit_date, is_active, department, job_role, job_level,
    base_salary_annual, store_id, manager_id, NULL::BIGINT AS change_id
FROM roster ANTI JOIN source USING (employee_id)
UNION ALL
SELECT
    w.employee_id,
    r.full_name,
    if(r.row_no IS NULL, first_hire, r.hire_date),
    if(change_type = 'exit', effective_date, NULL),
    change_type <> 'exit',
    w.department, w.job_role, w.job_level, w.base_salary_annual, w.store_id, w.manager_id, change_id
FROM winners w LEFT JOIN roster r USING (employee_id) LEFT JOIN hires USING (employee_id)
