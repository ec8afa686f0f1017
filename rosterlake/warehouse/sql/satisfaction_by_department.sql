-- uses: fact_employee_monthly
SELECT
    department,
    round_even(round(avg(employee_satisfaction) * 1000, 6), 0) / 1000 AS avg_satisfaction,
    round_even(round(avg(engagement_index) * 1000, 6), 0) / 1000 AS avg_engagement,
    round_even(round(avg(manager_evaluation) * 1000, 6), 0) / 1000 AS avg_manager_eval,
    count(employee_id) AS employee_months
FROM fact_employee_monthly
WHERE department IS NOT NULL
GROUP BY department
