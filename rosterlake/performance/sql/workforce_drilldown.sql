-- uses: fact_employee_monthly
SELECT
    grouping(year, store_id, department, job_level)::INT AS rolled_up,
    year, store_id, department, job_level,
    count(*) AS fact_rows,
    count(DISTINCT employee_id) AS employees,
    avg(performance_rating) AS avg_performance,
    avg(employee_satisfaction) AS avg_satisfaction,
    avg(productivity_index) AS avg_productivity
FROM fact_employee_monthly
GROUP BY CUBE (year, store_id, department, job_level)
HAVING count(*) > 0
