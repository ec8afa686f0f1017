-- uses: fact_employee_monthly
WITH months AS (
    SELECT year, year_month, count(*) AS ratings, avg(performance_rating) AS mean
    FROM fact_employee_monthly
    WHERE year_month IS NOT NULL AND performance_rating IS NOT NULL
    GROUP BY year, year_month
)
SELECT
    year_month,
    ratings,
    mean AS avg_performance,
    (SELECT avg(performance_rating) FROM fact_employee_monthly WHERE year = m.year) AS year_avg,
    (SELECT 1 + count(*) FROM months WHERE year = m.year AND round(mean, 9) > round(m.mean, 9))::INT
        AS rank_in_year,
    (SELECT 1 + count(*) FROM months WHERE round(mean, 9) > round(m.mean, 9))::INT AS overall_rank,
    (SELECT mean FROM months WHERE year_month = m.year_month - INTERVAL 12 MONTH) AS avg_year_before
FROM months m
