-- uses: stage_business_outcomes, store_list, fact_employee_monthly
WITH sellers AS (
    SELECT
        store_id,
        store_type,
        round(sum(sales_actual), 2) AS total_sales_actual,
        count(DISTINCT year_month) AS months_reported,
        avg(customer_satisfaction) AS avg_customer_satisfaction,
        avg(waste_percentage) AS avg_waste_pct
    FROM stage_business_outcomes JOIN store_list USING (store_id)
    GROUP BY store_id, store_type
    HAVING count(sales_actual) > 0
), placed AS (
    SELECT 'top' AS side,
        row_number() OVER (ORDER BY total_sales_actual DESC, store_id)::INT AS place, *
    FROM sellers
    UNION ALL
    SELECT 'bottom', row_number() OVER (ORDER BY total_sales_actual, store_id)::INT, * FROM sellers
)
SELECT
    placed.*,
    count(DISTINCT employee_id) AS staff_count,
    avg(performance_rating) AS avg_performance,
    avg(employee_satisfaction) AS avg_satisfaction,
    avg(training_hours) AS avg_training_hours
FROM placed LEFT JOIN fact_employee_monthly USING (store_id)
WHERE place <= 5
GROUP BY ALL
