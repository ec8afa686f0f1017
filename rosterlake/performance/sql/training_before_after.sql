-- uses: stage_monthly_performance
WITH months AS (
    SELECT employee_id, year_month, max(training_hours) AS hours, avg(performance_rating) AS rating
    FROM stage_monthly_performance
    GROUP BY employee_id, year_month
), events AS (
    SELECT
        employee_id,
        e.hours,
        avg(o.rating) FILTER (datediff('month', o.year_month, e.year_month) IN (1, 2, 3))
            AS earlier,
        avg(o.rating) FILTER (datediff('month', e.year_month, o.year_month) IN (1, 2, 3)) AS later
    FROM months e JOIN months o USING (employee_id)
    WHERE e.hours BETWEEN 0 AND 200
    GROUP BY employee_id, e.year_month, e.hours
)
SELECT
    CASE
        WHEN hours = 0 THEN 'none'
        WHEN hours <= 5 THEN '0-5h'
        WHEN hours <= 10 THEN '6-10h'
        WHEN hours <= 20 THEN '11-20h'
        WHEN hours <= 40 THEN '21-40h'
        ELSE '40h+'
    END AS training_bucket,
    count(*) AS events,
    count(DISTINCT employee_id) AS employees,
    avg(earlier) AS avg_before,
    avg(later) AS avg_after
FROM events
WHERE earlier IS NOT NULL AND later IS NOT NULL
GROUP BY training_bucket
