-- uses: fact_employee_monthly
SELECT
    department,
    count(*) AS pairs,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM (SELECT department, training_hours AS x, performance_rating AS y FROM fact_employee_monthly)
WHERE y IS NOT NULL AND x BETWEEN 0 AND 200
GROUP BY ROLLUP (department)
HAVING grouping(department) = 1 OR department IS NOT NULL
