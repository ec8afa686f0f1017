-- uses: stage_employees
SELECT
    grouping(department, job_level, employment_type)::INT AS rolled_up,
    department, job_level, employment_type,
    count(employee_id) AS total_employees,
    count(employee_id) FILTER (NOT is_active) AS resigned_employees,
    resigned_employees / nullif(total_employees, 0) * 100 AS turnover_rate_pct,
    avg(base_salary_annual) AS avg_salary,
    median(base_salary_annual) AS median_salary
FROM stage_employees
GROUP BY CUBE (department, job_level, employment_type)
HAVING count(*) > 0
