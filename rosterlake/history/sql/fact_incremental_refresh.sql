-- uses: performance_corrections_upsert, stage_role_kpis, stage_employees
SELECT
    p.employee_id, p.year_month, p.year, p.month,
    e.department, e.job_role, e.job_level, e.employment_type, e.store_id, e.manager_id, e.age,
    e.age_band, e.base_salary_annual, e.is_active,
    p.* EXCLUDE (employee_id, year_month, year, month, correction_id),
    k.kpi_1_name, k.kpi_1_value, k.kpi_2_name, k.kpi_2_value, k.kpi_3_name, k.kpi_3_value,
    k.productivity_index
FROM performance_corrections_upsert p
LEFT JOIN stage_role_kpis k
    ON p.employee_id IS NOT DISTINCT FROM k.employee_id
    AND p.year_month IS NOT DISTINCT FROM k.year_month
LEFT JOIN stage_employees e ON p.employee_id IS NOT DISTINCT FROM e.employee_id
