-- uses: fact_employee_monthly, stage_business_outcomes
WITH staff AS (
    SELECT store_id, year_month, staff_measure, avg(value) AS x
    FROM fact_employee_monthly UNPIVOT (value FOR staff_measure IN (
        performance_rating, employee_satisfaction, engagement_index, absenteeism_days
    ))
    GROUP BY ALL
), results AS (
    SELECT store_id, year_month, store_measure, avg(value) AS y
    FROM stage_business_outcomes UNPIVOT (value FOR store_measure IN (
        sales_achievement_pct, customer_satisfaction, nps_score, waste_percentage
    ))
    GROUP BY ALL
), observed AS (
    SELECT staff_measure, store_measure, x, y,
        datediff('month', staff.year_month, results.year_month)::INT AS lag_months
    FROM staff JOIN results USING (store_id)
), every_row AS (
    SELECT *, unnest([0, 1, 2, 3]) AS lag_months FROM (
        SELECT *, unnest([
            'sales_achievement_pct', 'customer_satisfaction', 'nps_score', 'waste_percentage'
        ]) AS store_measure FROM (
            SELECT unnest([
                'performance_rating', 'employee_satisfaction',
                'engagement_index', 'absenteeism_days'
            ]) AS staff_measure
        )
    )
)
SELECT
    staff_measure,
    store_measure,
    lag_months,
    count(x) AS pairs,
    if(count(DISTINCT round(x, 9)) > 1 AND count(DISTINCT round(y, 9)) > 1, corr(x, y), NULL)
        AS correlation
FROM every_row LEFT JOIN observed USING (staff_measure, store_measure, lag_months)
GROUP BY staff_measure, store_measure, lag_months
