-- uses: roster, stage_monthly_performance
SELECT
    employee_id,
    if(last_day(year_month) < hire_date, 'before_hire', 'after_exit') AS issue,
    count(*) AS reviews,
    min(year_month) AS first_month,
    max(year_month) AS last_month,
    coalesce(sum(monthly_bonus), 0) AS bonuses,
    coalesce(sum(benefits_cost), 0) AS benefits
FROM stage_monthly_performance JOIN roster USING (employee_id)
WHERE last_day(year_month) < hire_date OR year_month > exit_date
GROUP BY employee_id, issue
