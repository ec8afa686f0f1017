-- uses: stage_employees
SELECT
    department,
    count(employee_id) AS total_employees,
    count(employee_id) FILTER (NOT is_active) AS resigned_employees,
    round_even(resigned_employees / nullif(total_employees, 0) * 100 * 100, 0) / 100
        AS turnover_rate_pct
FROM stage_employees
WHERE department IS NOT NULL
GROUP BY department
