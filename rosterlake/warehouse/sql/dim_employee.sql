-- uses: stage_employees
SELECT
    employee_id, full_name, age, age_band, education_level, hire_date, exit_date, is_active,
    tenure_days, department, job_role, job_level, employment_type, base_salary_annual, store_id,
    manager_id, manager_name, manager_status
FROM stage_employees
