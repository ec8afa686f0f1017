-- uses: stage_monthly_performance, roster
WITH promotions AS (
    SELECT DISTINCT employee_id, year_month
    FROM stage_monthly_performance
    WHERE promotion_flag AND employee_id IS NOT NULL AND year_month IS NOT NULL
)
SELECT
    employee_id,
    year_month,
    row_number() OVER career::INT AS promotion_no,
    datediff('month', coalesce(lag(year_month) OVER career, hire_date), year_month)::INT
        AS months_waited,
    (
        SELECT avg(performance_rating) FROM stage_monthly_performance r
        WHERE r.employee_id = p.employee_id
            AND datediff('month', r.year_month, p.year_month) BETWEEN 1 AND 6
    ) AS prior_rating
FROM promotions p LEFT JOIN roster USING (employee_id)
WINDOW career AS (PARTITION BY employee_id ORDER BY year_month)
