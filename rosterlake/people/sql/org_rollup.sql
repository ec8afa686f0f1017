-- uses: chain_steps, stage_monthly_performance
WITH ratings AS (
    SELECT employee_id, sum(performance_rating) AS points, count(performance_rating) AS rated
    FROM stage_monthly_performance
    GROUP BY employee_id
)
SELECT
    reached AS manager_id,
    count(*) FILTER (steps = 1) AS direct_reports,
    count(*) AS total_reports,
    count(*) FILTER (NOT is_active) AS leavers,
    sum(points) / sum(rated) AS avg_performance
FROM chain_steps JOIN roster USING (employee_id) LEFT JOIN ratings USING (employee_id)
WHERE steps > 0
GROUP BY reached
