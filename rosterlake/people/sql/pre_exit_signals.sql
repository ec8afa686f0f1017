-- uses: roster, stage_monthly_performance
WITH monthly AS (
    SELECT employee_id, department, is_active, exit_date, year_month, measure, avg(value) AS value
    FROM (
        FROM stage_monthly_performance UNPIVOT (value FOR measure IN (
            performance_rating, employee_satisfaction, overtime_hours, absenteeism_days
        ))
    ) JOIN roster USING (employee_id)
    GROUP BY ALL
), baselines AS (
    SELECT department, year_month, measure, avg(value) AS baseline
    FROM monthly WHERE is_active GROUP BY ALL
)
SELECT
    measure,
    datediff('month', year_month, exit_date)::INT AS months_before_exit,
    count(*) AS leavers,
    avg(value) AS leaver_avg,
    avg(baseline) AS stayer_avg
FROM monthly JOIN baselines USING (department, year_month, measure)
WHERE months_before_exit BETWEEN 0 AND 11
GROUP BY measure, months_before_exit
