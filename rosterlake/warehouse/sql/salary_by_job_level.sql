-- uses: stage_employees
SELECT
    job_level,
    department,
    round_even(round(avg(base_salary_annual) * 100, 7), 0) / 100 AS avg_salary,
    round_even(round(median(base_salary_annual) * 100, 7), 0) / 100 AS median_salary,
    count(base_salary_annual) AS employee_count
FROM stage_employees
WHERE job_level IS NOT NULL AND department IS NOT NULL
GROUP BY job_level, department
