-- uses: fact_employee_monthly
SELECT
    CASE
        WHEN training_hours <= 5 THEN '0-5h'
        WHEN training_hours <= 10 THEN '6-10h'
        WHEN training_hours <= 20 THEN '11-20h'
        WHEN training_hours <= 40 THEN '21-40h'
        ELSE '40h+'
    END AS training_bucket,
    round_even(round(avg(performance_rating) * 1000, 6), 0) / 1000 AS avg_performance,
    round_even(round(avg(productivity_index) * 1000, 6), 0) / 1000 AS avg_productivity,
    count(employee_id) AS employee_months
FROM fact_employee_monthly
WHERE training_hours > 0 AND training_hours <= 200
GROUP BY training_bucket
