-- uses: stage_monthly_performance, employee_job_history
SELECT
    p.employee_id, year_month, performance_rating, employee_satisfaction,
    h.* EXCLUDE (employee_id, valid_to, is_current)
FROM stage_monthly_performance p
LEFT JOIN employee_job_history h
    ON p.employee_id = h.employee_id
    AND valid_from <= last_day(year_month)
    AND coalesce(valid_to, DATE 'infinity') > last_day(year_month)
