-- uses: fact_employee_monthly
WITH numbered AS MATERIALIZED (
    SELECT
        row_number() OVER () AS fact_row,
        absenteeism_days, age::DOUBLE AS age, base_salary_annual, employee_satisfaction,
        engagement_index, manager_evaluation, overtime_hours, performance_rating,
        productivity_index, training_hours
    FROM fact_employee_monthly
), cells AS (
    FROM numbered UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (fact_row))))
), observed AS (
    SELECT
        a.measure AS measure_a,
        b.measure AS measure_b,
        if(b.value IS NULL, NULL, a.value) AS x,
        if(a.value IS NULL, NULL, b.value) AS y
    FROM cells a JOIN cells b ON a.fact_row = b.fact_row AND a.measure < b.measure
)
SELECT
    measure_a,
    measure_b,
    count(x) AS pairs,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM observed
GROUP BY measure_a, measure_b
