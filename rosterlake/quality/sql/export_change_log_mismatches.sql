-- uses: roster
WITH sources AS (
    SELECT 'export' AS source, employee_id,
        if(exit_date < DATE '2025-01-01', 'left', 'employed') AS status,
        department, job_role, job_level, store_id, manager_id,
        try_cast(base_salary_annual AS DECIMAL(38, 2))::VARCHAR AS base_salary_annual
    FROM roster
    WHERE hire_date IS NULL OR hire_date < DATE '2025-01-01'
    UNION ALL
    SELECT 'log', employee_id, if(change_type = 'exit', 'left', 'employed'),
        department, job_role, job_level, store_id, manager_id,
        try_cast(base_salary_annual AS DECIMAL(38, 2))::VARCHAR
    FROM employee_changes
    WHERE effective_date < DATE '2025-01-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY employee_id ORDER BY effective_date DESC, recorded_at DESC, change_id DESC
    )
)
SELECT
    employee_id,
    column_name,
    max(value) FILTER (source = 'export') AS in_export,
    max(value) FILTER (source = 'log') AS in_log
FROM sources UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (COLUMNS(* EXCLUDE (source, employee_id)))
)
WHERE employee_id NOT IN (SELECT employee_id FROM employee_changes WHERE change_type = 'erase')
GROUP BY employee_id, column_name
HAVING in_export IS DISTINCT FROM in_log AND (column_name = 'status' OR count(*) = 2)
