-- uses: fact_employee_monthly, dim_manager
SELECT
    row_number() OVER (ORDER BY round(avg(performance_rating), 9) DESC, manager_id)::INT AS place,
    manager_id,
    avg(performance_rating) AS avg_performance,
    count(DISTINCT employee_id) AS team_size,
    manager_name,
    manager_status
FROM fact_employee_monthly JOIN dim_manager USING (manager_id)
GROUP BY manager_id, manager_name, manager_status
HAVING count(performance_rating) > 0
QUALIFY place <= 10
