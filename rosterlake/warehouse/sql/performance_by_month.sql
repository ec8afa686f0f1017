-- uses: fact_employee_monthly
SELECT
    year,
    month,
    year_month,
    round_even(round(avg(performance_rating) * 1000, 6), 0) / 1000 AS avg_performance,
    count(performance_rating) AS employee_count
FROM fact_employee_monthly
WHERE year_month IS NOT NULL
GROUP BY year, month, year_month
