-- uses: fact_employee_monthly, dim_manager
SELECT
    manager_id,
    round_even(round(avg(performance_rating) * 1000, 6), 0) / 1000 AS avg_performance,
    round_even(round(avg(engagement_index) * 1000, 6), 0) / 1000 AS avg_engagement,
    round_even(round(avg(employee_satisfaction) * 1000, 6), 0) / 1000 AS avg_satisfaction,
    count(DISTINCT employee_id) AS team_size,
    manager_name,
    manager_status
FROM fact_employee_monthly JOIN dim_manager USING (manager_id)
GROUP BY manager_id, manager_name, manager_status
