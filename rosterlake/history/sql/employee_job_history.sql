WITH days AS (
    SELECT
        employee_id,
        effective_date,
        struct_pack(
            department, job_role, job_level, base_salary_annual, store_id, manager_id,
            is_active := change_type <> 'exit'
        ) AS state
    FROM employee_changes
    WHERE employee_id NOT IN (SELECT employee_id FROM employee_changes WHERE change_type = 'erase')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY employee_id, effective_date ORDER BY recorded_at DESC, change_id DESC
    )
), versions AS (
    SELECT * FROM days
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY employee_id ORDER BY effective_date)
)
SELECT
    employee_id,
    effective_date AS valid_from,
    lead(effective_date) OVER career AS valid_to,
    lead(effective_date) OVER career IS NULL AS is_current,
    state.*
FROM versions
WINDOW career AS (PARTITION BY employee_id ORDER BY effective_date)
