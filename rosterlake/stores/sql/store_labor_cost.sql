-- uses: stage_monthly_performance, stage_business_outcomes, roster
WITH costs AS (
    SELECT store_id, year_month, count(*) AS reviews, sum(
        coalesce(base_salary_annual / 12, 0)
        + coalesce(monthly_bonus, 0)
        + coalesce(benefits_cost, 0)
    ) AS spent
    FROM (SELECT DISTINCT * FROM stage_monthly_performance) JOIN roster USING (employee_id)
    GROUP BY store_id, year_month
), sales AS (
    SELECT store_id, year_month, sum(sales_actual) AS sold
    FROM (SELECT DISTINCT * FROM stage_business_outcomes)
    GROUP BY store_id, year_month
)
SELECT
    store_id,
    year_month,
    coalesce(reviews, 0) AS staff_months,
    coalesce(spent, 0) AS labor_cost,
    coalesce(sold, 0) AS sales_actual,
    if(round(sold, 2) > 0, labor_cost / sold * 100, NULL) AS labor_pct
FROM costs FULL JOIN sales USING (store_id, year_month)
WHERE store_id IS NOT NULL AND year_month IS NOT NULL
