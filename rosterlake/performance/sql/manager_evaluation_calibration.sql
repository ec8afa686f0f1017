-- uses: roster, stage_monthly_performance
SELECT *, avg_evaluation - coalesce(leniency, 0) AS calibrated_evaluation
FROM (
    SELECT *, count(*) OVER teammates AS teammates,
        avg(gap) OVER teammates - avg(gap) OVER (PARTITION BY year) AS leniency
    FROM (
        SELECT employee_id, year, manager_id, avg(manager_evaluation) AS avg_evaluation,
            avg(manager_evaluation - performance_rating) AS gap
        FROM stage_monthly_performance JOIN roster USING (employee_id)
        WHERE year + performance_rating + manager_evaluation IS NOT NULL AND manager_id IS NOT NULL
        GROUP BY ALL
    )
    WINDOW teammates AS (
        PARTITION BY manager_id, year
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
