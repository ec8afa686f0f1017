-- uses: missing_markers, stage_employees, stage_stores, stage_monthly_performance
-- uses: stage_role_kpis, stage_business_outcomes
WITH texts (table_name, column_name, value) AS (
    SELECT 'employees', 'hire_date', hire_date FROM employees
    UNION ALL SELECT 'employees', 'exit_date', exit_date FROM employees
    UNION ALL SELECT 'stores', 'opening_date', opening_date FROM stores
    UNION ALL SELECT 'monthly_performance', 'year_month', year_month FROM monthly_performance
    UNION ALL SELECT 'role_kpis', 'year_month', year_month FROM role_kpis
    UNION ALL SELECT 'business_outcomes', 'year_month', year_month FROM business_outcomes
), verdicts (table_name, column_name, issue, is_bad) AS (
    SELECT table_name, column_name, 'unparsed', value NOT IN (FROM missing_markers) AND NOT if(
        column_name = 'year_month',
        value ~ '\d{4}-\d{1,2}' AND try_strptime(value, '%Y-%m') IS NOT NULL,
        value ~ '\d{1,2}/\d{1,2}/\d{4}' AND try_strptime(value, '%d/%m/%Y') IS NOT NULL
    ) FROM texts
    UNION ALL SELECT 'monthly_performance', 'promotion_flag', 'defaulted',
        coalesce(promotion_flag, '') IN (FROM missing_markers) FROM monthly_performance
    UNION ALL SELECT 'monthly_performance', 'salary_increase_flag', 'defaulted',
        coalesce(salary_increase_flag, '') IN (FROM missing_markers) FROM monthly_performance
    UNION ALL SELECT 'employees', 'age', 'out_of_range',
        age NOT BETWEEN 0 AND 99 FROM stage_employees
    UNION ALL SELECT 'monthly_performance', 'performance_rating', 'out_of_range',
        performance_rating NOT BETWEEN 0 AND 5 FROM stage_monthly_performance
    UNION ALL SELECT 'monthly_performance', 'training_hours', 'out_of_range',
        training_hours NOT BETWEEN 0 AND 200 FROM stage_monthly_performance
    UNION ALL SELECT 'monthly_performance', 'employee_satisfaction', 'out_of_range',
        employee_satisfaction NOT BETWEEN 0 AND 10 FROM stage_monthly_performance
    UNION ALL SELECT 'role_kpis', 'productivity_index', 'out_of_range',
        productivity_index NOT BETWEEN 0 AND 2 FROM stage_role_kpis
    UNION ALL SELECT 'business_outcomes', 'sales_target', 'zero',
        sales_target = 0 FROM stage_business_outcomes
    UNION ALL SELECT 'employees', 'exit_date', 'before_hire',
        exit_date < hire_date FROM stage_employees
    UNION ALL SELECT 'employees', 'exit_date', 'future',
        exit_date > DATE '2025-01-01' FROM stage_employees
)
SELECT table_name, column_name, issue, count(*) FILTER (is_bad) AS bad_rows, count(*) AS total_rows
FROM verdicts
GROUP BY ALL
