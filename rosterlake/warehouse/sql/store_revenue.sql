-- uses: stage_business_outcomes, stage_stores
SELECT totals.*, store_name, city, store_type
FROM (
    SELECT
        store_id,
        coalesce(sum(sales_target), 0)::BIGINT AS total_sales_target,
        round_even(coalesce(sum(sales_actual), 0) * 100, 0) / 100 AS total_sales_actual,
        round_even(round(avg(customer_satisfaction) * 100, 7), 0) / 100
            AS avg_customer_satisfaction,
        round_even(round(avg(nps_score) * 100, 7), 0) / 100 AS avg_nps_score,
        round_even(round(avg(waste_percentage) * 100, 7), 0) / 100 AS avg_waste_pct,
        round_even(round(avg(on_time_delivery) * 100, 7), 0) / 100 AS avg_on_time_delivery,
        round_even(total_sales_actual / nullif(total_sales_target, 0) * 100 * 100, 0) / 100
            AS overall_achievement_pct
    FROM stage_business_outcomes
    WHERE store_id IS NOT NULL
    GROUP BY store_id
) totals
LEFT JOIN stage_stores USING (store_id)
