-- uses: stage_monthly_performance
WITH heavy AS (
    SELECT employee_id, year_month, max(overtime_hours) AS hours, avg(employee_satisfaction) AS mood
    FROM stage_monthly_performance
    WHERE employee_id IS NOT NULL AND year_month IS NOT NULL
    GROUP BY employee_id, year_month
    HAVING hours >= 20
), starts AS (
    SELECT employee_id, year_month AS first_month FROM heavy
    EXCEPT
    SELECT employee_id, (year_month + INTERVAL 1 MONTH)::DATE FROM heavy
)
SELECT
    h.employee_id,
    first_month,
    max(year_month) AS last_month,
    count(*)::INT AS streak_months,
    sum(hours) AS total_overtime_hours,
    avg(mood) AS avg_satisfaction
FROM heavy h ASOF JOIN starts s ON h.employee_id = s.employee_id AND year_month >= first_month
GROUP BY h.employee_id, first_month
HAVING count(*) >= 3
