-- uses: roster, stage_monthly_performance
SELECT
    job_level,
    count(*) AS employees,
    avg(age) AS avg_age,
    avg(rating) AS avg_performance,
    if(min(age) < max(age), regr_slope(rating, age), NULL) AS slope,
    if(min(age) < max(age) AND count(DISTINCT round(rating, 9)) > 1, corr(rating, age), NULL)
        AS correlation
FROM (
    SELECT job_level, age, avg(performance_rating) AS rating
    FROM roster JOIN stage_monthly_performance USING (employee_id)
    WHERE age BETWEEN 0 AND 99 AND performance_rating IS NOT NULL
    GROUP BY employee_id, job_level, age
)
GROUP BY ROLLUP (job_level)
HAVING grouping(job_level) = 1 OR job_level IS NOT NULL
