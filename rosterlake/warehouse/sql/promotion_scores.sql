-- uses: fact_employee_monthly
SELECT
    employee_id,
    avg(performance_rating) AS avg_performance,
    avg(employee_satisfaction) AS avg_satisfaction,
    avg(productivity_index) AS avg_productivity,
    count(*) FILTER (promotion_flag) AS total_promotions,
    count(year_month) AS months_observed,
    avg_performance / 5 * 40 + avg_satisfaction / 10 * 30 + avg_productivity / 2 * 30
        AS promotion_score
FROM fact_employee_monthly
GROUP BY employee_id
