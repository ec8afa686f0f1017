-- uses: fact_employee_monthly
SELECT
    age_band,
    round_even(round(avg(performance_rating) * 1000, 6), 0) / 1000 AS avg_performance,
    round_even(round(avg(productivity_index) * 1000, 6), 0) / 1000 AS avg_productivity,
    round_even(round(avg(employee_satisfaction) * 1000, 6), 0) / 1000 AS avg_satisfaction,
    count(employee_id) AS employee_months
FROM fact_employee_monthly
WHERE age_band IS NOT NULL
GROUP BY age_band
