-- uses: turnover_by_department, salary_by_job_level, performance_by_month
-- uses: manager_team_performance, training_vs_performance, store_revenue
-- uses: satisfaction_by_department, productivity_by_role, promotion_candidates, age_vs_performance
SELECT 'fact_employee_monthly' AS table_name, count(*) AS input_rows, 0::BIGINT AS dropped_rows,
    (SELECT count(*) FROM fact_employee_monthly) AS output_rows FROM stage_monthly_performance
UNION ALL SELECT 'v_turnover_by_department', count(*), count(*) - count(department),
    (SELECT count(*) FROM turnover_by_department) FROM stage_employees
UNION ALL SELECT 'v_salary_by_job_level', count(*), count(*) - count(job_level || department),
    (SELECT count(*) FROM salary_by_job_level) FROM stage_employees
UNION ALL SELECT 'v_store_revenue', count(*), count(*) - count(store_id),
    (SELECT count(*) FROM store_revenue) FROM stage_business_outcomes
UNION ALL SELECT 'v_performance_by_month', count(*), count(*) - count(year_month),
    (SELECT count(*) FROM performance_by_month) FROM fact_employee_monthly
UNION ALL SELECT 'v_manager_team_performance', count(*), count(*) - count(manager_id),
    (SELECT count(*) FROM manager_team_performance) FROM fact_employee_monthly
UNION ALL SELECT 'v_training_vs_performance', count(*),
    count(*) - count(*) FILTER (training_hours > 0 AND training_hours <= 200),
    (SELECT count(*) FROM training_vs_performance) FROM fact_employee_monthly
UNION ALL SELECT 'v_satisfaction_by_department', count(*), count(*) - count(department),
    (SELECT count(*) FROM satisfaction_by_department) FROM fact_employee_monthly
UNION ALL SELECT 'v_productivity_by_role', count(*), count(*) - count(job_role),
    (SELECT count(*) FROM productivity_by_role) FROM fact_employee_monthly
UNION ALL SELECT 'v_promotion_candidates', count(*),
    count(*) - count(*) FILTER (
        employee_id IN (SELECT employee_id FROM stage_employees WHERE is_active)
    ),
    (SELECT count(*) FROM promotion_candidates) FROM fact_employee_monthly
UNION ALL SELECT 'v_age_vs_performance', count(*), count(*) - count(age_band),
    (SELECT count(*) FROM age_vs_performance) FROM fact_employee_monthly
