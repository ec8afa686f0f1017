-- uses: fact_employee_monthly
SELECT
    job_role,
    round_even(round(avg(productivity_index) * 1000, 6), 0) / 1000 AS avg_productivity,
    round_even(round(avg(performance_rating) * 1000, 6), 0) / 1000 AS avg_performance,
    count(employee_id) AS employee_months
FROM fact_employee_monthly
WHERE job_role IS NOT NULL
GROUP BY job_role
